"""Maintain the sample history table: upsert late-arriving files and roll them back.

The history is read far more often than it is updated, so updates are copy-on-write: the affected
week partitions are rewritten and reads remain a plain scan. Every value that a file supplied or
overwrote is also kept in ``SAMPLE_VERSIONS``, so a rollback can determine which value to restore.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterloom.model import DEVICE_KEY, SERIES_KEY, UploadBatch
from meterloom.operators.samples import file_samples
from meterloom.operators.skew import broadcast_if_small
from meterloom.operators.validation import validate
from meterloom.operators.weeks import TASK_COLUMN, union_and_partition_by_week
from meterloom.options import DEFAULTS, Options
from meterloom.plans.gating import FILE_STATUS
from meterloom.sinks.store import Store, Table
from meterloom.sinks.upsert import WEEK_COLUMN, with_week
from meterloom.workspace import materialize, scratch_folder

_SAMPLE_KEY = [*SERIES_KEY, "utc_time", WEEK_COLUMN]
_VALUE_COLUMNS = ["utc_time", "reading"]
_SAMPLE_SCHEMA = (
    "building string, device string, point_name string, utc_time timestamp_ntz"
)

HISTORY = Table(
    "history",
    f"{_SAMPLE_SCHEMA}, reading double, file_id bigint, outcome string, {WEEK_COLUMN} date",
    partition_by=WEEK_COLUMN,
)
SAMPLE_VERSIONS = Table(
    "claims",
    f"{_SAMPLE_SCHEMA}, reading double, file_id bigint, {WEEK_COLUMN} date",
    partition_by=WEEK_COLUMN,
)
WITHDRAWN_FILES = Table("withdrawn_files", "file_id bigint")
WITHDRAWN_VALUES = Table(
    "withdrawn_values",
    f"{_SAMPLE_SCHEMA}, withdrawn_file_id bigint, withdrawn_reading double, outcome string",
)


def initialize_history(samples: DataFrame, store: Store) -> None:
    """Seed the history with the feed's samples. Does nothing if it is already initialized.

    Each task writes one file per week in its partition, so ``samples`` should keep the
    partitioning produced by ``feed_samples``.
    """
    rows = samples.withColumns(
        {"file_id": F.lit(None).cast("long"), "outcome": F.lit("kept")}
    )
    store.commit(
        {HISTORY: with_week(rows, F.col("utc_time"))}, "start", arranged=[HISTORY]
    )


def upsert_files(batch: UploadBatch, store: Store, options: Options = DEFAULTS) -> None:
    """Upsert samples from a batch's valid files, resolving conflicts by highest ``file_id``.

    A sample is marked ``updated`` if it was in the feed and ``inserted`` otherwise. An earlier
    file never overwrites a later one, so batches can be replayed or merged out of order. Files
    that have been rolled back are excluded.
    """
    with scratch_folder(store.spark) as scratch:
        status = materialize(validate(batch, options), scratch)
        accepted = status.filter("ok").join(
            store.read(WITHDRAWN_FILES), "file_id", "left_anti"
        )
        accepted_ids = broadcast_if_small(accepted.select("file_id"))
        samples = file_samples(
            batch.rows.join(accepted_ids, "file_id", "left_semi"), options
        )
        incoming = materialize(
            with_week(samples.drop("source_rows"), F.col("utc_time")), scratch
        )
        weeks = HISTORY.partitions_of(incoming)
        existing = store.read(HISTORY, partitions=weeks)
        outcome = (
            F.when(F.count("file_id") == 0, "kept")
            .when(F.bool_or(F.col("outcome") != "inserted"), "updated")
            .otherwise("inserted")
        )
        merged = (
            union_and_partition_by_week(
                [existing, incoming], SERIES_KEY, _VALUE_COLUMNS
            )
            .groupBy(TASK_COLUMN, *_SAMPLE_KEY)
            .agg(
                F.coalesce(F.max_by("reading", "file_id"), F.max("reading")).alias(
                    "reading"
                ),
                F.max("file_id").alias("file_id"),
                outcome.alias("outcome"),
            )
        )
        feed_rows = _prune_unchanged_weeks(
            existing.filter(F.isnull("file_id")).drop("outcome"), incoming
        )
        versions = (
            union_and_partition_by_week(
                [feed_rows, incoming], SERIES_KEY, _VALUE_COLUMNS
            )
            .withColumn("files", F.count("file_id").over(_sample_window()))
            .filter(F.col("files") > 0)
        )
        changes = {HISTORY: merged, SAMPLE_VERSIONS: versions, FILE_STATUS: status}
        store.commit(
            changes, replacing={HISTORY: weeks}, arranged=[HISTORY, SAMPLE_VERSIONS]
        )


def roll_back_files(files: DataFrame, store: Store) -> None:
    """Roll back the given files by ``file_id``, as if they had never been merged.

    Each affected sample is restored from the latest remaining file (``earlier_file``), then from
    the feed (``feed``), and is ``deleted`` if neither has it. The rollback is recorded in
    ``WITHDRAWN_FILES`` and ``WITHDRAWN_VALUES``. The operation is idempotent.
    """
    with scratch_folder(store.spark) as scratch:
        already_withdrawn = store.read(WITHDRAWN_FILES)
        newly_withdrawn = materialize(
            files.select("file_id").dropna().subtract(already_withdrawn), scratch
        )
        rollback_ids = broadcast_if_small(newly_withdrawn)
        affected = store.read(HISTORY).join(rollback_ids, "file_id", "left_semi")
        withdrawn = materialize(affected, scratch).withColumnsRenamed(
            {"file_id": "withdrawn_file_id", "reading": "withdrawn_reading"}
        )
        weeks = HISTORY.partitions_of(withdrawn)
        excluded_ids = broadcast_if_small(already_withdrawn.union(newly_withdrawn))
        versions = store.read(SAMPLE_VERSIONS, partitions=weeks).join(
            excluded_ids, "file_id", "left_anti"
        )
        replacements = materialize(_with_replacement(withdrawn, versions), scratch)

        is_deleted = F.isnull("successor")
        is_from_feed = F.isnull("successor.file_id")
        restored = replacements.filter(~is_deleted).select(
            *_SAMPLE_KEY,
            "successor.*",
            F.when(is_from_feed, "kept").otherwise(F.col("outcome")).alias("outcome"),
        )
        unchanged = store.read(HISTORY, partitions=weeks).join(
            rollback_ids, "file_id", "left_anti"
        )
        outcome = (
            F.when(is_deleted, "deleted")
            .when(is_from_feed, "feed")
            .otherwise("earlier_file")
        )
        changes = {
            HISTORY: union_and_partition_by_week(
                [unchanged, restored], SERIES_KEY, _VALUE_COLUMNS
            ),
            WITHDRAWN_VALUES: replacements.withColumn("outcome", outcome),
            WITHDRAWN_FILES: newly_withdrawn,
        }
        store.commit(changes, replacing={HISTORY: weeks}, arranged=[HISTORY])


def read_withdrawals(store: Store) -> DataFrame:
    """Return each rolled-back value with its sample's current ``file_id`` and ``reading``."""
    withdrawn = store.read(WITHDRAWN_VALUES)
    withdrawn_with_week = with_week(withdrawn, F.col("utc_time"))
    current = store.read(
        HISTORY, partitions=HISTORY.partitions_of(withdrawn_with_week)
    ).drop("outcome")
    columns = withdrawn.drop("outcome").columns
    return _with_replacement(withdrawn_with_week, current).select(
        *columns, "successor.*", "outcome"
    )


def _sample_window() -> WindowSpec:
    # Lead with the hash: sorting is fastest when the first sort key has high cardinality.
    return Window.partitionBy(
        F.xxhash64(*SERIES_KEY), "utc_time", TASK_COLUMN, *SERIES_KEY
    )


def _with_replacement(withdrawn: DataFrame, versions: DataFrame) -> DataFrame:
    """Add a ``successor`` to each withdrawn row: its sample's latest entry in ``versions``."""
    is_withdrawn = F.isnotnull("withdrawn_file_id")
    latest = F.max(F.when(~is_withdrawn, F.struct("file_id", "reading"))).over(
        _sample_window()
    )
    combined = union_and_partition_by_week(
        [withdrawn, _prune_unchanged_weeks(versions, withdrawn)],
        SERIES_KEY,
        [*_VALUE_COLUMNS, "withdrawn_reading"],
    )
    return (
        combined.withColumn("successor", latest).filter(is_withdrawn).drop(TASK_COLUMN)
    )


def _prune_unchanged_weeks(samples: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep only the (device, week) pairs in ``changes``. Hash collisions only retain extra rows."""
    key_hash = F.xxhash64(*DEVICE_KEY, WEEK_COLUMN)
    changed_hashes = broadcast_if_small(
        changes.select(key_hash.alias("touched")).distinct()
    )
    return samples.join(changed_hashes, key_hash == F.col("touched"), "left_semi")
