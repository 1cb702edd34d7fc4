"""Align time series using resampling and as-of joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    add_seconds,
    elapsed_seconds,
    epoch_seconds,
    from_epoch_seconds,
)
from meterloom.model import DEVICE_KEY, SERIES_KEY
from meterloom.operators.ordering import with_previous_in_time


def resample_to_grid(
    samples: DataFrame,
    step_seconds: int = QUARTER_HOUR,
    max_gap_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Resample every series to a regular grid, filling short gaps by linear interpolation.

    Longer gaps stay empty, and nothing is extrapolated.
    """
    start = F.col("previous_utc_time")
    end = F.col("utc_time")
    grid_time = F.col("grid_time")
    can_interpolate = end <= add_seconds(start, max_gap_seconds)
    last_slot = F.floor(epoch_seconds(end) / step_seconds)
    first_slot = F.when(
        can_interpolate, F.floor(epoch_seconds(start) / step_seconds) + 1
    )
    weight = elapsed_seconds(start, grid_time) / elapsed_seconds(start, end)
    interpolated = (
        F.col("previous_reading")
        + (F.col("reading") - F.col("previous_reading")) * weight
    )
    return (
        with_previous_in_time(samples, SERIES_KEY)
        .withColumn("last_slot", last_slot)
        .withColumn(
            "slot", F.explode(F.sequence(F.least(first_slot, "last_slot"), "last_slot"))
        )
        .withColumn("grid_time", from_epoch_seconds(F.col("slot") * step_seconds))
        .filter((grid_time == end) | (can_interpolate & (grid_time > start)))
        .select(
            *SERIES_KEY,
            grid_time.alias("utc_time"),
            F.when(grid_time == end, F.col("reading"))
            .otherwise(interpolated)
            .alias("reading"),
            (grid_time != end).alias("interpolated"),
        )
    )


def join_temperature_asof(
    power: DataFrame, temperatures: DataFrame, max_age_seconds: int = HOUR
) -> DataFrame:
    """Left-join each power sample to its building's latest temperature within ``max_age_seconds``.

    This as-of join unions both inputs and sorts them within time buckets of ``max_age_seconds``.
    Each temperature is replicated into the next bucket, so buckets can be processed independently.
    Ties between simultaneous temperatures go to the device name that sorts first.
    """
    time = F.col("utc_time")
    bucket = F.floor(epoch_seconds(F.col("utc_time")) / max_age_seconds)
    observations = temperatures.select(
        "building",
        time,
        F.explode(F.array(bucket, bucket + 1)).alias("slice"),
        F.struct(
            F.col("reading").alias("temperature"),
            time.alias("temperature_time"),
            F.col("device").alias("temperature_device"),
        ).alias("observation"),
    )
    loads = power.select(
        *DEVICE_KEY, time, bucket.alias("slice"), F.col("reading").alias("kw")
    )
    running_window = (
        Window.partitionBy("building", "slice")
        .orderBy(time, F.desc_nulls_last("observation.temperature_device"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_recent = time <= add_seconds(F.col("latest.temperature_time"), max_age_seconds)
    return (
        loads.unionByName(observations, allowMissingColumns=True)
        .withColumn(
            "latest", F.last("observation", ignorenulls=True).over(running_window)
        )
        .filter(F.isnull("observation"))
        .withColumn("latest", F.when(is_recent, F.col("latest")))
        .select(*DEVICE_KEY, time, "kw", "latest.*")
    )
