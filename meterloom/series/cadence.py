"""Sampling interval and completeness metrics for each series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    HOUR,
    PACIFIC,
    QUARTER_HOUR,
    Clock,
    epoch_seconds,
    floor_time,
    hours_in_day,
    local_date,
)
from meterloom.model import SERIES_KEY
from meterloom.operators.ordering import with_previous_in_time


def profile_intervals(samples: DataFrame) -> DataFrame:
    """Profile each series' time span, modal and maximum intervals, and samples off the 15-minute grid."""
    time = F.col("utc_time")
    interval_stats = (
        with_previous_in_time(samples.select(*SERIES_KEY, time), SERIES_KEY)
        .groupBy(
            *SERIES_KEY, (time - F.col("previous_utc_time")).cast("long").alias("step")
        )
        .agg(
            F.count("*").alias("samples"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.count_if(time != floor_time(time, QUARTER_HOUR)).alias("off_grid"),
        )
    )
    mode_sort_key = F.when(F.isnotnull("step"), F.struct(-F.col("samples"), "step"))
    return interval_stats.groupBy(*SERIES_KEY).agg(
        F.sum("samples").alias("samples"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("off_grid").alias("off_grid"),
        F.min_by("step", mode_sort_key).alias("usual_step"),
        F.max("step").alias("max_step"),
    )


def measure_completeness(readings: DataFrame, clock: Clock = PACIFIC) -> DataFrame:
    """Compute the fraction of hours with data per series and local day, including empty days."""
    time = F.col("utc_time")
    date = F.col("local_date")
    # A day's hours are consecutive, so they fit a bitmask that aggregates without a second shuffle.
    hour_bit = F.expr("shiftleft(1L, CAST(pmod(hour, 64) AS INT))")
    daily_hours = (
        readings.withColumn("hour", F.floor(epoch_seconds(time) / HOUR))
        .groupBy(*SERIES_KEY, F.unix_date(local_date(time, clock.zone)).alias("day"))
        .agg(F.bit_count(F.bit_or(hour_bit)).alias("hours"))
    )
    next_day = F.lead("day").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    return (
        daily_hours.withColumn("until", F.coalesce(next_day - 1, "day"))
        .select(
            "*",
            F.posexplode(F.sequence("day", "until")).alias(
                "silent_for", "calendar_day"
            ),
        )
        .withColumn("local_date", F.date_from_unix_date("calendar_day"))
        .select(
            *SERIES_KEY,
            date,
            hours_in_day(date, clock.zone).alias("hours_expected"),
            F.when(F.col("silent_for") == 0, F.col("hours"))
            .otherwise(0)
            .alias("hours_present"),
        )
        .withColumn("completeness", F.try_divide("hours_present", "hours_expected"))
    )
