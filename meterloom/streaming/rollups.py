"""Incremental aggregate tables that stay exact as new rows, duplicates and corrections arrive.

A single shuffle co-locates each micro-batch with the stored rows of the weeks it affects. The
batch is aggregated into sums, counts, minimums and maximums, which are merged with the stored rows
by key. Only changed rows are written.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.clock import HOUR, PACIFIC, Clock, add_seconds, floor_time
from meterloom.model import DEVICE_KEY, MAIN_POINTS, SERIES_KEY
from meterloom.operators.samples import filter_valid_times, filter_usable_feed_rows
from meterloom.operators.weeks import (
    TASK_COLUMN,
    union_and_partition_by_week,
    count_rows_by_week,
)
from meterloom.sinks.store import Store, Table
from meterloom.sinks.upsert import WEEK_COLUMN, with_week
from meterloom.sources.tables import SCHEMAS
from meterloom.streaming.runner import Materializer, commit_each_batch

HOURLY = Table(
    "hourly",
    "building string, device string, point_name string, hour_start timestamp_ntz, "
    "on_time_rows bigint, late_rows bigint, mean_reading double, min_reading double, "
    f"max_reading double, sum_reading double, {WEEK_COLUMN} date",
    partition_by=WEEK_COLUMN,
    key=(*SERIES_KEY, "hour_start"),
)
LATE_ROWS = Table("late_rows", f"{SCHEMAS['meter_feed']}, utc_time timestamp_ntz")


def _add_stored_value(col_name: str) -> Column:
    return F.zeroifnull(col_name) + F.zeroifnull(F.col("stored")[col_name])


def _aggregate_and_join_stored(
    df: DataFrame, agg_exprs: Mapping[str, Column], store: Store, table: Table
) -> DataFrame:
    """Aggregate readings by the table's key and attach the existing aggregates as ``stored``.

    The last key column must be a timestamp.
    """
    *key_cols, time_col = table.key
    df = with_week(df, F.col(time_col))
    week_counts = count_rows_by_week(df)
    versions_df = store.versions(table, week_counts).select(
        *table.full_key, *agg_exprs, "commit_no"
    )
    value_cols = [time_col, "reading", *agg_exprs]
    latest_stored = F.struct(
        *[F.max_by(name, "commit_no").alias(name) for name in agg_exprs]
    )
    return (
        union_and_partition_by_week(
            [df, versions_df],
            key_cols,
            value_cols,
            week_counts + count_rows_by_week(versions_df),
        )
        .groupBy(TASK_COLUMN, *table.full_key)
        .agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()],
            latest_stored.alias("stored"),
            F.count("reading").alias("new_rows"),
        )
        .filter(F.col("new_rows") > 0)
    )


def wide_table(points: Mapping[str, str] = MAIN_POINTS) -> Table:
    """Define the output table of ``start_wide_rows``, with a mean, sum and count per point."""
    fields = [
        f"{name} double, {name}_sum double, {name}_rows bigint"
        for name in points.values()
    ]
    return Table(
        "wide",
        f"building string, device string, utc_time timestamp_ntz, {', '.join(fields)}, "
        f"source_rows bigint, {WEEK_COLUMN} date",
        partition_by=WEEK_COLUMN,
        key=(*DEVICE_KEY, "utc_time"),
    )


def start_wide_rows(
    feed: DataFrame,
    store: Store,
    points: Mapping[str, str] = MAIN_POINTS,
    clock: Clock = PACIFIC,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one row per device and corrected time, with the mean of each selected point."""
    table = wide_table(points)
    agg_exprs = {"source_rows": F.count("reading")}
    for point, name in points.items():
        reading = F.when(F.col("point_name") == point, F.col("reading"))
        agg_exprs |= {f"{name}_sum": F.sum(reading), f"{name}_rows": F.count(reading)}
    mean_exprs = {
        name: F.try_divide(f"{name}_sum", f"{name}_rows") for name in points.values()
    }

    def compute_changes(
        batch_df: DataFrame, materialize: Materializer
    ) -> dict[Table, DataFrame]:
        readings_df = filter_valid_times(batch_df, clock).select(
            *SERIES_KEY, "utc_time", "reading"
        )
        wide_df = _aggregate_and_join_stored(readings_df, agg_exprs, store, table)
        merge_exprs = {name: _add_stored_value(name) for name in agg_exprs}
        return {table: wide_df.withColumns(merge_exprs).withColumns(mean_exprs)}

    valid_df = filter_usable_feed_rows(feed, list(points))
    return commit_each_batch(valid_df, store, compute_changes, every, arranged=[table])


def start_hourly_statistics(
    feed: DataFrame,
    store: Store,
    late_after_hours: int = 24,
    clock: Clock = PACIFIC,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert statistics per series and UTC hour into ``HOURLY``; append late rows to ``LATE_ROWS``.

    Lateness is based on a row's ``received_at``, not its position in the stream, so results do not
    depend on batch boundaries or restarts. Late rows are counted but excluded from the statistics.
    """
    event_time = F.col("utc_time")
    is_late = F.col("late")
    on_time_reading = F.when(~is_late, F.col("reading"))
    valid_df = filter_valid_times(filter_usable_feed_rows(feed), clock).withColumn(
        "late", F.col("received_at") > add_seconds(event_time, late_after_hours * HOUR)
    )
    merge_exprs = {
        name: _add_stored_value(name)
        for name in ("on_time_rows", "late_rows", "sum_reading")
    } | {
        "min_reading": F.least("min_reading", "stored.min_reading"),
        "max_reading": F.greatest("max_reading", "stored.max_reading"),
    }
    agg_exprs = {
        "on_time_rows": F.count(on_time_reading),
        "late_rows": F.count_if(is_late),
        "sum_reading": F.sum(on_time_reading),
        "min_reading": F.min(on_time_reading),
        "max_reading": F.max(on_time_reading),
    }

    def compute_changes(
        batch_df: DataFrame, materialize: Materializer
    ) -> dict[Table, DataFrame]:
        hour_start = floor_time(event_time, HOUR).alias("hour_start")
        readings_df = batch_df.select(*SERIES_KEY, hour_start, is_late, "reading")
        hourly_df = (
            _aggregate_and_join_stored(readings_df, agg_exprs, store, HOURLY)
            .withColumns(merge_exprs)
            .withColumn("mean_reading", F.try_divide("sum_reading", "on_time_rows"))
        )
        return {HOURLY: hourly_df, LATE_ROWS: batch_df.filter(is_late)}

    return commit_each_batch(valid_df, store, compute_changes, every, arranged=[HOURLY])
