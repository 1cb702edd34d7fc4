"""Streaming validation and deduplication of the live feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.model import SERIES_KEY
from meterloom.operators.timestamps import with_corrected_time
from meterloom.operators.units import with_units
from meterloom.operators.validation import feed_rejection_reason
from meterloom.operators.weeks import (
    TASK_COLUMN,
    union_and_partition_by_week,
    count_rows_by_week,
)
from meterloom.options import DEFAULTS, Options
from meterloom.sinks.store import Store, Table
from meterloom.sinks.upsert import WEEK_COLUMN, with_week
from meterloom.sources.tables import SCHEMAS
from meterloom.streaming.runner import Materializer, commit_each_batch

CLEAN = Table(
    "clean",
    "reading_id bigint, building string, device string, point_name string, "
    f"utc_time timestamp_ntz, reading double, units string, {WEEK_COLUMN} date",
    partition_by=WEEK_COLUMN,
)
QUARANTINE = Table(
    "quarantine",
    f"{SCHEMAS['meter_feed']}, reason string, {WEEK_COLUMN} date",
    partition_by=WEEK_COLUMN,
)


def start_cleaning(
    feed: DataFrame, store: Store, options: Options = DEFAULTS, every: str | None = None
) -> StreamingQuery:
    """Append each ``reading_id`` once, to ``CLEAN`` or to ``QUARANTINE`` with a rejection reason.

    A redelivered row is a copy of the original, so it has the same series and week. Checking that
    week's stored IDs therefore detects the duplicate no matter how late it arrives.
    """

    def compute_changes(
        batch_df: DataFrame, materialize: Materializer
    ) -> dict[Table, DataFrame]:
        corrected_df = with_corrected_time(batch_df, options.clock)
        with_week_df = with_week(corrected_df, F.coalesce("utc_time", "received_at"))
        validated_df = with_week_df.withColumn("reason", feed_rejection_reason()).drop(
            "clock_status"
        )
        rejected_df = materialize(
            validated_df.filter(F.isnotnull("reason")).dropDuplicates(["reading_id"])
        )
        quarantined_df = store.read(
            QUARANTINE, partitions=QUARANTINE.partitions_of(rejected_df)
        )
        clean_df = _deduplicate_new_rows(validated_df.filter(F.isnull("reason")), store)
        return {
            CLEAN: with_units(clean_df, options.unit_overrides),
            QUARANTINE: rejected_df.join(quarantined_df, "reading_id", "left_anti"),
        }

    return commit_each_batch(feed, store, compute_changes, every, arranged=[CLEAN])


def _deduplicate_new_rows(df: DataFrame, store: Store) -> DataFrame:
    """Return one row per ``reading_id`` that is not already in ``CLEAN``.

    A single shuffle partitions the rows for both deduplication and writing.
    """
    value_cols = ["reading_id", "utc_time", "reading"]
    week_counts = count_rows_by_week(df)
    stored_df = store.read(CLEAN, partitions=week_counts).select(
        *SERIES_KEY, WEEK_COLUMN, "reading_id"
    )
    dfs = [df.select(*SERIES_KEY, WEEK_COLUMN, *value_cols), stored_df]
    # Stored IDs have a null utc_time after the union, so they sort before incoming duplicates.
    dedup_window = Window.partitionBy("reading_id", TASK_COLUMN).orderBy(
        F.asc_nulls_first("utc_time")
    )
    return (
        union_and_partition_by_week(
            dfs, SERIES_KEY, value_cols, week_counts + count_rows_by_week(stored_df)
        )
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter((F.col("copy") == 1) & F.isnotnull("utc_time"))
    )
