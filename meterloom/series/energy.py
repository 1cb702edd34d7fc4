"""Consumption and demand metrics, and consistency checks for electric meters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    HOUR,
    MINUTE,
    PACIFIC,
    QUARTER_HOUR,
    Clock,
    add_seconds,
    elapsed_seconds,
    floor_time,
    local_date,
)
from meterloom.functions.units import standard_units
from meterloom.model import DEVICE_KEY, SERIES_KEY
from meterloom.operators.cleaning import drop_null_keys
from meterloom.operators.ordering import with_previous_in_time
from meterloom.operators.reshape import pivot_wide
from meterloom.operators.samples import filter_valid_times

# Points that are cumulative counters.
COUNTERS = (
    "kWh",
    "GasFlowTotal_Unscaled",
    "WaterFlowTotal",
    "water_volume_accumulator",
)
_PHASES = {"Current_A": "phase_a", "Current_B": "phase_b", "Current_C": "phase_c"}
_PEAK_TOLERANCE = 1e-6
_MIN_METERED_KWH = 0.001


def _was_reset(counter: str) -> Column:
    """Flag a drop below half the previous value as a reset to zero; smaller drops are corrections."""
    return F.col(counter) < F.col(f"previous_{counter}") / 2


def _local_date_column(clock: Clock) -> Column:
    return local_date(F.col("utc_time"), clock.zone).alias("local_date")


def _pivot_complete_samples(
    usable_rows: DataFrame, points: Mapping[str, str], clock: Clock
) -> DataFrame:
    """Pivot to one row per device and corrected timestamp, keeping rows that have all ``points``."""
    wide = pivot_wide(usable_rows, [*DEVICE_KEY, "wall_time"], points)
    return filter_valid_times(drop_null_keys(wide, list(points.values())), clock).drop(
        "wall_time"
    )


def consumption_per_day(
    counter_samples: DataFrame, clock: Clock = PACIFIC
) -> DataFrame:
    """Sum counter deltas per local day, attributing each delta to the day its interval ends."""
    reading = F.col("reading")
    is_reset = _was_reset("reading")
    delta = F.when(is_reset, reading).otherwise(reading - F.col("previous_reading"))
    return (
        with_previous_in_time(counter_samples, SERIES_KEY)
        .filter(F.isnotnull("previous_reading"))
        .groupBy(*SERIES_KEY, _local_date_column(clock))
        .agg(
            standard_units(F.col("point_name")).alias("units"),
            F.sum(delta).alias("consumption"),
            F.count("*").alias("step_count"),
            F.count_if(is_reset).alias("resets"),
        )
    )


def peak_demand_per_month(
    power_samples: DataFrame, clock: Clock = PACIFIC
) -> DataFrame:
    """Compute peak and mean 15-minute demand and the first peak time per device and local month."""
    time, demand = F.col("utc_time"), F.col("demand")
    month_key = [*DEVICE_KEY, "month_start"]
    is_peak = demand >= F.col("peak") - _PEAK_TOLERANCE
    return (
        power_samples.groupBy(
            *DEVICE_KEY, floor_time(time, QUARTER_HOUR).alias("utc_time")
        )
        .agg(F.avg("reading").alias("demand"))
        .withColumn("month_start", F.trunc(local_date(time, clock.zone), "month"))
        .withColumn("peak", F.max(demand).over(Window.partitionBy(*month_key)))
        .groupBy(*month_key)
        .agg(
            F.count("*").alias("intervals"),
            F.max(demand).alias("peak_kw"),
            F.min(F.when(is_peak, time)).alias("peak_time"),
            F.avg(demand).alias("mean_kw"),
        )
    )


def compare_power_with_energy(
    usable_rows: DataFrame, clock: Clock = PACIFIC, max_step_minutes: int = 30
) -> DataFrame:
    """Integrate each device's kW per day and compare it with the increase in its kWh counter.

    A ``ratio`` far from 1 suggests incorrect scaling or units. Outages and resets are excluded.
    """
    start = F.col("previous_utc_time")
    end = F.col("utc_time")
    metered_kwh = F.col("metered_kwh")
    ratio = F.when(
        metered_kwh > _MIN_METERED_KWH, F.col("integrated_kwh") / metered_kwh
    )
    return (
        with_previous_in_time(
            _pivot_complete_samples(usable_rows, {"kW": "kw", "kWh": "kwh"}, clock),
            DEVICE_KEY,
        )
        .filter(
            (end <= add_seconds(start, max_step_minutes * MINUTE)) & ~_was_reset("kwh")
        )
        .groupBy(*DEVICE_KEY, _local_date_column(clock))
        .agg(
            F.count("*").alias("intervals"),
            F.sum(F.col("kwh") - F.col("previous_kwh")).alias("metered_kwh"),
            F.sum(F.col("kw") * elapsed_seconds(start, end) / HOUR).alias(
                "integrated_kwh"
            ),
        )
        .withColumn("ratio", ratio)
    )


def phase_imbalance_per_day(
    usable_rows: DataFrame, clock: Clock = PACIFIC
) -> DataFrame:
    """Summarize daily current imbalance: the maximum relative deviation from the three-phase mean."""
    phases = [F.col(name) for name in _PHASES.values()]
    mean = F.col("mean_current")
    imbalance = F.greatest(*[F.abs(phase - mean) for phase in phases]) / mean
    return (
        _pivot_complete_samples(usable_rows, _PHASES, clock)
        .withColumn("mean_current", sum(phases) / len(phases))
        .filter(mean > 0)
        .groupBy(*DEVICE_KEY, _local_date_column(clock))
        .agg(
            F.count("*").alias("instants"),
            F.avg(imbalance).alias("mean_imbalance"),
            F.max(imbalance).alias("max_imbalance"),
        )
    )
