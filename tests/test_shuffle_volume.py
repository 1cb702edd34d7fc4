"""Check that full-scan jobs shuffle packed rows and stay correct across partition boundaries."""

from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterloom.audits.clocks import estimate_clock_shifts
from meterloom.learning.changes import detect_change_points
from meterloom.learning.identities import apply_identities, match_identities
from meterloom.model import UploadBatch
from meterloom.operators import bundles
from meterloom.operators.reshape import collect_points_by_time
from meterloom.operators.samples import feed_samples, filter_usable_text_rows
from meterloom.plans import history
from meterloom.series.anomalies import with_rolling_stats
from meterloom.sinks.store import Store
from meterloom.sources.tables import SCHEMAS
from meterloom.streaming import cleaning, rollups
from meterloom.streaming.runner import read_stream
from tests.builders import MONDAY, SAMPLES_SCHEMA, build_quarter_hourly_rows, table
from tests.comparison import assert_rows

SINGLE_READING = "reading:double"


def get_shuffle_schemas(df) -> list[str]:
    """Return the schema of each shuffle exchange in the DataFrame's physical plan."""

    def walk(node) -> list[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        node_schemas = [node.schema().catalogString()]
        children = node.children()
        child_schemas = [
            schema for n in range(children.size()) for schema in walk(children.apply(n))
        ]
        return (
            node_schemas + child_schemas
            if node.nodeName() == "Exchange"
            else child_schemas
        )

    return walk(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def shuffled(small_tasks, monkeypatch) -> list[str]:
    """Record the shuffle schemas of every DataFrame written to Parquet during the test."""
    schemas = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        schemas.extend(get_shuffle_schemas(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return schemas


def test_packing_preserves_nulls_and_duplicates_across_blocks(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr(bundles, "_BLOCK_BYTES", 400)
    rows = [
        ([None, "a", ""][n % 3], n % 5 or None, [None, "x"][n % 2]) for n in range(200)
    ]
    input_df = table(spark, "name string, n int, note string", rows).coalesce(1)
    packed_df = bundles.pack_rows(input_df, ["n", "note"])
    assert 3 < packed_df.count() < 50
    assert_rows(bundles.unpack_rows(packed_df, ["n", "note"]), rows)


def test_hourly_rows_are_not_shuffled_per_candidate_change_point(spark, shuffled):
    values = [(100 + step % 96 / 10) * (3 if step >= 400 else 1) for step in range(800)]
    changes_df = detect_change_points(
        table(spark, SAMPLES_SCHEMA, build_quarter_hourly_rows("m", "kW", values))
    )
    assert_rows(
        changes_df.select("kind", "change_time"),
        [("scale", MONDAY + timedelta(hours=100))],
    )
    assert ",level:double" not in str(shuffled)


def build_merged_store(spark, store_dir) -> Store:
    times = [datetime(2024, 1, day) for day in (10, 20)]
    feed_rows = [
        (n, "B", "m", time, "kW", float(n), time) for n, time in enumerate(times * 2)
    ]
    staged_rows = [(7, day, "B", "m", f"2024-01-{day}", "kW", "7") for day in (20, 30)]
    store = Store(spark, store_dir)
    history.initialize_history(
        feed_samples(table(spark, SCHEMAS["meter_feed"], feed_rows)), store
    )
    history.upsert_files(
        UploadBatch(table(spark, SCHEMAS["staged_rows"], staged_rows)), store
    )
    return store


def test_rollback_does_not_shuffle_unpacked_readings(spark, shuffled, tmp_path):
    store = build_merged_store(spark, tmp_path)
    shuffled.clear()
    history.roll_back_files(table(spark, "file_id bigint", [(7,)]), store)
    assert SINGLE_READING not in str(shuffled)
    assert_rows(
        history.read_withdrawals(store).select(F.day("utc_time"), "reading", "outcome"),
        [(20, 2.0, "feed"), (30, None, "deleted")],
    )


def test_upsert_does_not_shuffle_unpacked_readings(spark, shuffled, tmp_path):
    merged_df = build_merged_store(spark, tmp_path).read(history.HISTORY)
    assert SINGLE_READING not in str(shuffled)
    assert_rows(
        merged_df.select(F.day("utc_time"), "reading", "outcome"),
        [(10, 1.0, "kept"), (20, 7.0, "updated"), (30, 7.0, "inserted")],
    )


def build_streamed_store(spark, base_dir, start_query) -> Store:
    """Stream two batches into a store: two readings a week apart, then a duplicate of the second."""
    times = [MONDAY, MONDAY + timedelta(weeks=1)]
    rows = [(n, "B", "m", time, "kW", float(n), time) for n, time in enumerate(times)]
    store = Store(spark, base_dir / "store")
    landing_dir = str(base_dir / "landed")
    for batch in (rows, rows[1:]):
        table(spark, SCHEMAS["meter_feed"], batch).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
    start_query(
        read_stream(spark, landing_dir, SCHEMAS["meter_feed"], 1), store
    ).awaitTermination()
    return store


def test_cleaning_shuffles_only_rejected_readings_unpacked(spark, shuffled, tmp_path):
    store = build_streamed_store(spark, tmp_path, cleaning.start_cleaning)
    assert all("reason:" in schema for schema in shuffled if SINGLE_READING in schema)
    assert_rows(
        store.read(cleaning.CLEAN).select("reading_id", "reading"), [(0, 0.0), (1, 1.0)]
    )


def test_hourly_statistics_do_not_shuffle_unpacked_rows(spark, shuffled, tmp_path):
    hourly_df = build_streamed_store(
        spark, tmp_path, rollups.start_hourly_statistics
    ).read(rollups.HOURLY)
    assert SINGLE_READING not in str(shuffled)
    assert_rows(hourly_df.select("on_time_rows", "mean_reading"), [(1, 0.0), (2, 1.0)])


def test_identity_matching_does_not_shuffle_seniority_with_readings(spark, shuffled):
    feed_df, files_df = (
        table(
            spark,
            SAMPLES_SCHEMA.replace("utc", "wall"),
            build_quarter_hourly_rows(device, "kW", range(1, 13)),
        )
        for device in ("m", "other")
    )
    matches_df = match_identities(
        feed_df, files_df, table(spark, SCHEMAS["devices"], [(1, "B", "m")])
    )
    assert not any(
        "wall_time:" in schema and "seniority:" in schema for schema in shuffled
    )
    assert_rows(
        matches_df.select("device", "earlier_device", "score"), [("other", "m", 1.0)]
    )


def test_apply_identities_does_not_shuffle(spark, small_tasks):
    schema = (
        "building string, device string, earlier_building string, earlier_device string"
    )
    readings_df = table(
        spark, SAMPLES_SCHEMA, build_quarter_hourly_rows("new", "kW", [1])
    )
    renamed_df = apply_identities(
        readings_df, table(spark, schema, [("B", "new", "B", "old")])
    )
    assert not get_shuffle_schemas(renamed_df)
    assert_rows(renamed_df.select("device"), [("old",)])


def test_clock_shifts_match_across_weeks_without_shuffling_unpacked_readings(
    spark, shuffled
):
    start = datetime(2024, 6, 2, 19)
    feed_df = table(
        spark, SAMPLES_SCHEMA, build_quarter_hourly_rows("m", "kW", range(40), start)
    )
    shifted_rows = build_quarter_hourly_rows(
        "m", "kW", range(40), start - timedelta(hours=1)
    )
    files_df = table(spark, SAMPLES_SCHEMA, shifted_rows).withColumn(
        "file_id", F.lit(1)
    )
    shifts_df = estimate_clock_shifts(files_df, feed_df)
    assert SINGLE_READING not in str(shuffled + get_shuffle_schemas(shifts_df))
    assert_rows(shifts_df, [(1, "B", "m", 60, 40, 40)])


def test_rolling_stats_span_weeks_without_shuffling_unpacked_readings(spark, shuffled):
    samples_df = table(
        spark,
        SAMPLES_SCHEMA,
        build_quarter_hourly_rows("m", "kW", range(300), datetime(2024, 6, 1, 9)),
    )
    stats_df = with_rolling_stats(samples_df).select(
        "reading", "history_samples", "history_mean"
    )
    assert SINGLE_READING not in str(shuffled + get_shuffle_schemas(stats_df))
    rows_with_history = [
        (float(n), min(n, 96), float(mean(range(n)[-96:]))) for n in range(1, 300)
    ]
    assert_rows(stats_df, [(0.0, 0, None), *rows_with_history])


def test_collect_points_by_time_sizes_partitions_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 20)
    days = [(MONDAY + timedelta(days=n)).isoformat() for n in range(600)]
    rows = [(1, n, "B", "m", day, "kW", "1") for n, day in enumerate(days)]
    wide_df = collect_points_by_time(
        filter_usable_text_rows(table(spark, SCHEMAS["staged_rows"], rows))
    )
    partition_sizes = [
        size for _, size in wide_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 40


def test_wide_rows_are_not_shuffled_unpacked(spark, shuffled, tmp_path):
    wide_df = build_streamed_store(spark, tmp_path, rollups.start_wide_rows).read(
        rollups.wide_table()
    )
    assert "kw_sum:double" not in str(shuffled)
    assert_rows(wide_df.select("source_rows", "kw"), [(1, 0.0), (2, 1.0)])
