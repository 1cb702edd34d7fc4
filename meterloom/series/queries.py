"""Time series reports over the meter feed table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.operators.samples import (
    feed_samples,
    filter_valid_times,
    latest_corrections,
    filter_usable_feed_rows,
)
from meterloom.series import anomalies, cadence, clipping, energy, resampling
from meterloom.sources.tables import read_table


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_feed")


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' time span, modal sampling interval and readings off the 15-minute grid."""
    return cadence.profile_intervals(feed_samples(_read_feed(spark, data_dir)))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly coverage per series and local day to identify days that need a backfill."""
    return cadence.measure_completeness(
        filter_valid_times(filter_usable_feed_rows(_read_feed(spark, data_dir)))
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reports the same value."""
    return anomalies.find_stuck_runs(latest_corrections(_read_feed(spark, data_dir)))


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to the preceding 24 hours of their series."""
    return anomalies.find_spikes(feed_samples(_read_feed(spark, data_dir)))


def clipped_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' normal range after iterative sigma clipping."""
    return clipping.clip_outliers(feed_samples(_read_feed(spark, data_dir)))


def interpolate_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to a 15-minute grid, interpolating gaps of up to two hours."""
    return resampling.resample_to_grid(feed_samples(_read_feed(spark, data_dir)))


def align_load_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each power reading to its building's latest temperature."""
    feed = _read_feed(spark, data_dir)
    return resampling.join_temperature_asof(
        feed_samples(feed, ["kW"]), feed_samples(feed, ["Temperature"])
    )


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily energy, gas and water consumption, accounting for counter resets."""
    return energy.consumption_per_day(
        feed_samples(_read_feed(spark, data_dir), energy.COUNTERS)
    )


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's monthly peak 15-minute demand and when it occurred."""
    return energy.peak_demand_per_month(
        feed_samples(_read_feed(spark, data_dir), ["kW"])
    )


def power_energy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each meter's power readings with its energy counter for each day."""
    return energy.compare_power_with_energy(
        filter_usable_feed_rows(_read_feed(spark, data_dir))
    )


def phase_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily load imbalance of three-phase meters."""
    return energy.phase_imbalance_per_day(
        filter_usable_feed_rows(_read_feed(spark, data_dir))
    )
