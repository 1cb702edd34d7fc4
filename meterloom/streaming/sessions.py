"""Sessionize the feed into periods of continuous reporting per device.

``session_window`` emits a session only after a watermark closes it. Here, open sessions are visible
immediately, and an arbitrarily late row can still merge two sessions. Stored sessions are split at
week boundaries, so a micro-batch reads only the weeks it affects, regardless of session length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.clock import MINUTE, PACIFIC, Clock, floor_time
from meterloom.model import DEVICE_KEY
from meterloom.operators.intervals import with_island_start
from meterloom.operators.samples import filter_valid_times, filter_usable_feed_rows
from meterloom.sinks.store import Store, Table
from meterloom.sinks.upsert import WEEK_COLUMN, with_week
from meterloom.streaming.runner import Materializer, commit_each_batch

# A session merged into an earlier one stays in the table as a tombstone, with absorbed = true.
SESSIONS = Table(
    "sessions",
    "building string, device string, session_start timestamp_ntz, session_end timestamp_ntz, "
    f"source_rows bigint, absorbed boolean, {WEEK_COLUMN} date",
    partition_by=WEEK_COLUMN,
    key=(*DEVICE_KEY, "session_start"),
)


def _with_session(
    intervals_df: DataFrame, key_cols: list[str], max_gap_minutes: int
) -> DataFrame:
    max_gap = F.lit(max_gap_minutes * MINUTE).cast("interval second")
    return with_island_start(
        intervals_df, key_cols, "session_start", "session_end", max_gap
    )


def _merge_sessions(sessionized_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return sessionized_df.groupBy(
        *DEVICE_KEY, F.col("stretch_start").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("source_rows").alias("source_rows"),
        *extra_aggs,
    )


def read_sessions(store: Store, max_gap_minutes: int = 60) -> DataFrame:
    """Return the current sessions, including open ones, merged across week boundaries.

    ``max_gap_minutes`` must match the value used by the stream that wrote them.
    """
    weekly_df = store.read(SESSIONS).filter(~F.col("absorbed"))
    return _merge_sessions(_with_session(weekly_df, DEVICE_KEY, max_gap_minutes))


def start_sessions(
    feed: DataFrame,
    store: Store,
    max_gap_minutes: int = 60,
    clock: Clock = PACIFIC,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each device's sessions; only a gap longer than ``max_gap_minutes`` ends a session."""
    max_gap_seconds = max_gap_minutes * MINUTE
    event_time = F.col("utc_time")

    def compute_changes(
        batch_df: DataFrame, materialize: Materializer
    ) -> dict[Table, DataFrame]:
        # Each time bucket is only as wide as the maximum gap, so its rows always share a session.
        bucketed_df = with_week(batch_df, event_time).withColumn(
            "slice", floor_time(event_time, max_gap_seconds)
        )
        intervals_df = materialize(
            bucketed_df.groupBy(*DEVICE_KEY, WEEK_COLUMN, "slice").agg(
                F.min(event_time).alias("session_start"),
                F.max(event_time).alias("session_end"),
                F.count("*").alias("source_rows"),
            )
        )
        affected_weeks_df = store.read(
            SESSIONS, partitions=SESSIONS.partitions_of(intervals_df)
        )
        stored_df = affected_weeks_df.filter(~F.col("absorbed")).join(
            intervals_df, [*DEVICE_KEY, WEEK_COLUMN], "left_semi"
        )
        combined_df = intervals_df.unionByName(
            stored_df.drop("absorbed"), allowMissingColumns=True
        )
        sessionized_df = materialize(
            _with_session(combined_df, [*DEVICE_KEY, WEEK_COLUMN], max_gap_minutes)
        )
        is_new = F.isnotnull("slice")
        merged_df = _merge_sessions(
            sessionized_df,
            F.min(WEEK_COLUMN).alias(WEEK_COLUMN),
            F.bool_or(is_new).alias("changed"),
        )
        updated_df = merged_df.filter("changed").withColumn("absorbed", F.lit(False))
        superseded_df = sessionized_df.filter(
            ~is_new & (F.col("session_start") != F.col("stretch_start"))
        )
        tombstones_df = superseded_df.select(
            *SESSIONS.full_key, F.lit(True).alias("absorbed")
        )
        return {
            SESSIONS: updated_df.unionByName(tombstones_df, allowMissingColumns=True)
        }

    return commit_each_batch(
        filter_valid_times(filter_usable_feed_rows(feed), clock),
        store,
        compute_changes,
        every,
    )
