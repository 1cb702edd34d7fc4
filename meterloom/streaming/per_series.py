"""Streaming aggregations that keep one row per series in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.clock import PACIFIC, Clock
from meterloom.functions.units import is_unknown_point
from meterloom.model import SERIES_KEY
from meterloom.operators.cleaning import drop_null_keys
from meterloom.operators.samples import filter_valid_times, filter_usable_feed_rows
from meterloom.sinks.store import Store, Table
from meterloom.streaming.runner import Materializer, commit_each_batch

_SERIES_SCHEMA = "building string, device string, point_name string"

CURRENT_VALUES = Table(
    "current_values",
    f"{_SERIES_SCHEMA}, utc_time timestamp_ntz, reading_id bigint, reading double, "
    "received_at timestamp_ntz",
    key=tuple(SERIES_KEY),
)
UNKNOWN_SERIES = Table(
    "unknown_series",
    f"{_SERIES_SCHEMA}, first_received timestamp_ntz, last_received timestamp_ntz, "
    "source_rows bigint",
    key=tuple(SERIES_KEY),
)
ALERTS = Table("alerts", f"{_SERIES_SCHEMA}, first_received timestamp_ntz")


def start_current_values(
    feed: DataFrame, store: Store, clock: Clock = PACIFIC, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest reading for each series by corrected time.

    Ties are broken by the highest ``reading_id``, which is the latest correction.
    """
    latest_reading = F.max(
        F.struct("utc_time", "reading_id", "reading", "received_at")
    ).alias("newest")
    current_df = (
        filter_valid_times(filter_usable_feed_rows(feed), clock)
        .groupBy(*SERIES_KEY)
        .agg(latest_reading)
    )
    return commit_each_batch(
        current_df.select(*SERIES_KEY, "newest.*"),
        store,
        lambda batch_df, _: {CURRENT_VALUES: batch_df},
        every,
    )


def start_unknown_point_alerts(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Alert once per series whose point is not in the standard catalog, and track its row count."""
    series_stats_df = (
        drop_null_keys(feed, SERIES_KEY)
        .filter(is_unknown_point(F.col("point_name")))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count("*").alias("source_rows"),
        )
    )

    def compute_changes(
        batch_df: DataFrame, materialize: Materializer
    ) -> dict[Table, DataFrame]:
        updated_df = materialize(batch_df)
        new_alerts_df = updated_df.join(store.read(ALERTS), SERIES_KEY, "left_anti")
        return {UNKNOWN_SERIES: updated_df, ALERTS: new_alerts_df}

    return commit_each_batch(series_stats_df, store, compute_changes, every)
