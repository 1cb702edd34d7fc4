"""Tests for the store and the validation, load and upsert jobs that write to it."""

import os
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterloom.model import UploadBatch
from meterloom.plans import gating, history, loading
from meterloom.sinks.store import Store, Table
from meterloom.sources.tables import SCHEMAS, read_table
from meterloom.workspace import materialize, scratch_folder, get_shared_root
from tests.builders import SAMPLES_SCHEMA, build_csv, write_files, table
from tests.comparison import assert_rows, collect_rows

LOG_TABLE = Table("log", "name string, value int")
CURRENT_TABLE = Table("current", "name string, value int", key=("name",))


def test_commit_is_idempotent_per_label_and_read_returns_latest_version(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "a [store]")
    assert store.read(CURRENT_TABLE).isEmpty()
    for label, rows in (
        ("one", [("a", 1), ("b", 1)]),
        ("two", [("a", None)]),
        ("one", [("c", 3)]),
    ):
        changes_df = table(spark, LOG_TABLE.schema, rows)
        store.commit({LOG_TABLE: changes_df, CURRENT_TABLE: changes_df}, label)
    assert_rows(store.read(LOG_TABLE), [("a", 1), ("b", 1), ("a", None)])
    assert_rows(store.read(LOG_TABLE, "two"), [("a", None)])
    assert_rows(store.read(CURRENT_TABLE), [("a", None), ("b", 1)])


def test_compaction_preserves_data_and_drops_old_versions(spark, tmp_path):
    partitioned_table = Table(
        "split", "name string, value int, part int", partition_by="part", key=("name",)
    )
    store = Store(spark, tmp_path)

    def upsert(*rows: tuple) -> None:
        store.commit(
            dict.fromkeys(
                (partitioned_table, CURRENT_TABLE),
                table(spark, partitioned_table.schema, rows),
            )
        )

    upsert(("a", 1, 1), ("b", 1, 1), ("c", 1, 2))
    upsert(("a", 2, 1), ("c", 2, 2))
    store.compact(partitioned_table, F.col("part") == 1)
    store.compact(CURRENT_TABLE)
    upsert(("b", 3, 1))

    assert_rows(store.read(partitioned_table), [("a", 2, 1), ("b", 3, 1), ("c", 2, 2)])
    assert_rows(store.read(CURRENT_TABLE), [("a", 2), ("b", 3), ("c", 2)])
    assert (
        store.versions(partitioned_table).count(),
        store.versions(CURRENT_TABLE).count(),
    ) == (5, 4)


def test_tidy_limits_directory_count_and_preserves_rows_and_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("meterloom.sinks.store.CROWD", 3)
    store = Store(spark, tmp_path)
    rows = [("ab"[batch_id % 2], batch_id) for batch_id in range(10)]
    for name, batch_id in rows:
        changes_df = table(spark, LOG_TABLE.schema, [(name, batch_id)])
        store.commit(
            {LOG_TABLE: changes_df, CURRENT_TABLE: changes_df}, f"batch-{batch_id}"
        )
        store.tidy([LOG_TABLE, CURRENT_TABLE])
        assert (
            len({os.path.dirname(path) for path in store.read(LOG_TABLE).inputFiles()})
            <= 4
        )
    assert_rows(store.read(LOG_TABLE), rows)
    assert_rows(store.read(CURRENT_TABLE), rows[-2:])
    assert_rows(store.read(LOG_TABLE, "batch-1"), [("b", 1)])


def test_failed_commit_is_atomic_and_can_be_retried(spark, tmp_path):
    store = Store(spark, tmp_path)
    valid_df = table(spark, LOG_TABLE.schema, [("a", 1)])
    with pytest.raises(Exception, match="lost"):
        store.commit(
            {
                LOG_TABLE: valid_df,
                CURRENT_TABLE: valid_df.withColumn(
                    "value", F.raise_error("lost").cast("int")
                ),
            },
            "one",
        )
    assert not store.has("one") and store.read(LOG_TABLE).isEmpty()
    store.commit({LOG_TABLE: valid_df, CURRENT_TABLE: valid_df}, "one")
    assert_rows(store.read(LOG_TABLE), [("a", 1)])


def test_intermediate_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch_folder(spark) as scratch_dir:
        (path,) = materialize(spark.range(1, numPartitions=1), scratch_dir).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path
    assert not os.path.exists(scratch_dir)


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_file_validation_passes_or_quarantines_all_rows_of_each_listed_file(
    spark, awkward_dir, tmp_path
):
    rows_df, files_df = (
        read_table(spark, awkward_dir, name) for name in ("staged_rows", "staged_files")
    )
    store = Store(spark, tmp_path)
    gating.validate_and_route_files(UploadBatch(rows_df, files_df), store)
    errors_by_file = dict(
        collect_rows(store.read(gating.FILE_STATUS).select("file_id", "error_code"))
    )
    listed_rows = [row for row in collect_rows(rows_df) if row[0] in errors_by_file]
    assert_rows(
        store.read(gating.PASSED_FILES),
        [row for row in listed_rows if not errors_by_file[row[0]]],
    )
    assert_rows(
        store.read(gating.QUARANTINED_FILES),
        [
            (*row, errors_by_file[row[0]])
            for row in listed_rows
            if errors_by_file[row[0]]
        ],
    )


def test_row_validation_parses_valid_rows_and_quarantines_raw_invalid_rows(
    spark, tmp_path
):
    rows = [
        (1, 1, "B", "m", "2024-06-30 23:45", "kW", "1,5"),
        (1, 2, "B", "m", "soon", "kW", "N/A"),
    ]
    store = Store(spark, tmp_path)
    gating.validate_and_route_rows(table(spark, SCHEMAS["staged_rows"], rows), store)
    assert_rows(
        store.read(gating.CLEAN_ROWS),
        [(1, 1, "B", "m", "kW", datetime(2024, 7, 1, 7), 15.0)],
    )
    assert_rows(store.read(gating.QUARANTINED_ROWS), [(*rows[1], "MISSING_VALUE")])


def test_incremental_load_ingests_only_new_or_modified_files(spark, tmp_path):
    valid_csv = build_csv(
        "B,m,2024-06-30 23:45,kW,1",
        "B,m,20240630T234500,kW,2",
        "B,m,2024-11-03T01:30,kW,9",
    )
    input_dir = write_files(
        tmp_path / "in", {"good.csv": valid_csv, "bad.csv": build_csv("B,m,soon,x,4")}
    )
    store = Store(spark, tmp_path / "store")
    initial_row = (
        "good.csv",
        "B",
        "m",
        "kW",
        datetime(2024, 7, 1, 7),
        date(2024, 7, 1),
        1.5,
        2,
        "kilowatts",
    )
    for _ in range(2):
        loading.load_directory(input_dir, store)
        assert_rows(store.read(loading.READINGS), [initial_row])
        assert store.read(gating.FILE_STATUS).count() == 2

    loading.load_directory(
        write_files(input_dir, {"bad.csv": build_csv("B,m,2024-01-01,x,4")}), store
    )
    repaired_row = (
        "bad.csv",
        "B",
        "m",
        "x",
        datetime(2024, 1, 1, 8, 15),
        date(2024, 1, 1),
        4.0,
        1,
        None,
    )
    assert_rows(store.read(loading.READINGS), [initial_row, repaired_row])
    assert len(list(tmp_path.glob("store/readings/*/local_date=*"))) == 2

    loading.load_directory(
        write_files(input_dir, {"good.csv": build_csv("B,m,2024-01-01,x,4")}), store
    )
    assert_rows(
        store.read(loading.READINGS), [repaired_row, ("good.csv", *repaired_row[1:])]
    )


def test_upsert_is_idempotent_and_older_file_never_overwrites_newer(spark, tmp_path):
    def get_utc_time(day: int) -> datetime:
        return datetime(2024, 1, day, 8, 15)

    def upsert_file(file_id: int) -> None:
        rows = [
            (file_id, day, "B", "m", f"2024-01-{day}", "kW", str(file_id))
            for day in (10, 20)
        ]
        history.upsert_files(
            UploadBatch(table(spark, SCHEMAS["staged_rows"], rows)), store
        )

    store = Store(spark, tmp_path)
    history.initialize_history(
        table(
            spark,
            SAMPLES_SCHEMA,
            [("B", "m", "kW", 0.0, get_utc_time(day)) for day in (1, 10)],
        ),
        store,
    )
    for file_id in (2, 3, 3, 1):
        upsert_file(file_id)

    assert_rows(
        store.read(history.HISTORY).select("utc_time", "reading", "file_id", "outcome"),
        [
            (get_utc_time(1), 0.0, None, "kept"),
            (get_utc_time(10), 3.0, 3, "updated"),
            (get_utc_time(20), 3.0, 3, "inserted"),
        ],
    )
    assert len(list(tmp_path.glob("history/*/utc_week=2024-01-01"))) == 1


def test_rollback_restores_overwritten_values_and_prevents_reingestion(spark, tmp_path):
    days_by_file = {1: [10], 2: [10, 11, 12, 29], 3: [12]}
    rows = [
        (file_id, day, "B", "m", f"2024-01-{day}", "kW", str(file_id))
        for file_id, days in days_by_file.items()
        for day in days
    ]
    store = Store(spark, tmp_path)
    batch = UploadBatch(table(spark, SCHEMAS["staged_rows"], rows))
    feed_rows = [
        ("B", "m", "kW", 0.0, datetime(2024, 1, day, 8, 15)) for day in (10, 11)
    ]
    history.initialize_history(table(spark, SAMPLES_SCHEMA, feed_rows), store)

    for _ in range(2):
        history.upsert_files(batch, store)
        history.roll_back_files(table(spark, "file_id bigint", [(2,)]), store)
        assert_rows(
            store.read(history.HISTORY).select(
                F.day("utc_time"), "reading", "file_id", "outcome"
            ),
            [
                (10, 1.0, 1, "updated"),
                (11, 0.0, None, "kept"),
                (12, 3.0, 3, "inserted"),
            ],
        )
    assert_rows(
        store.read(history.WITHDRAWN_VALUES).select(F.day("utc_time"), "outcome"),
        [(10, "earlier_file"), (11, "feed"), (29, "deleted")],
    )
