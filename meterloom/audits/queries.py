"""Audit reports that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.audits import clocks, coverage, files, fleet, names, register
from meterloom.operators.layout import list_exports
from meterloom.operators.samples import (
    feed_samples,
    file_samples,
    filter_valid_times,
    filter_usable_feed_rows,
    filter_usable_text_rows,
)
from meterloom.sources.tables import read_table


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that conflict across staged files, before one overwrites the other."""
    return files.find_conflicts(
        file_samples(read_table(spark, data_dir, "staged_rows"))
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files with duplicate content, regardless of file name and row order."""
    return files.find_duplicate_files(read_table(spark, data_dir, "staged_rows"))


def point_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points added or removed between a device's consecutive staged files."""
    return files.find_point_set_changes(read_table(spark, data_dir, "staged_rows"))


def linked_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged files that share device-days, directly or transitively."""
    return files.group_linked_files(read_table(spark, data_dir, "staged_rows"))


def sample_rows_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of raw rows from each staged file for manual review."""
    return files.sample_rows_per_file(read_table(spark, data_dir, "staged_rows"))


def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a device's exports with overlapping dates, which would load the same days twice."""
    return coverage.find_overlaps(
        list_exports(read_table(spark, data_dir, "staged_rows"))
    )


def covered_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's contiguous exported date ranges and the gaps between them."""
    return coverage.merge_date_ranges(
        list_exports(read_table(spark, data_dir, "staged_rows"))
    )


def fillable_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each feed series and measure how much the staged files can backfill."""
    gaps = coverage.find_gaps(feed_samples(read_table(spark, data_dir, "meter_feed")))
    staged_rows = filter_valid_times(
        filter_usable_text_rows(read_table(spark, data_dir, "staged_rows"))
    )
    return coverage.measure_gap_coverage(gaps, staged_rows)


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from both the feed and staged files, to request from a vendor."""
    feed_rows = filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed"))
    staged_rows = filter_usable_text_rows(read_table(spark, data_dir, "staged_rows"))
    valid_rows = filter_valid_times(
        feed_rows.unionByName(staged_rows, allowMissingColumns=True)
    )
    return coverage.find_missing_days(valid_rows)


def clock_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files and devices that lose timestamps or fail at DST transitions."""
    return clocks.measure_clock_changes(read_table(spark, data_dir, "staged_rows"))


def resolve_repeated_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve timestamps of staged readings in the DST fall-back hour using file row order."""
    return clocks.resolve_ambiguous_times(read_table(spark, data_dir, "staged_rows"))


def clock_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time shift that best matches the live feed, per staged file and device."""
    return clocks.estimate_clock_shifts(
        file_samples(read_table(spark, data_dir, "staged_rows")),
        feed_samples(read_table(spark, data_dir, "meter_feed")),
    )


def suggest_point_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's unknown point names and suggest standard names for likely misspellings."""
    return names.suggest_names(read_table(spark, data_dir, "meter_feed"))


def point_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unknown point names that are variants of each other."""
    return names.cluster_names(read_table(spark, data_dir, "meter_feed"))


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered devices with no readings, and unregistered devices with readings."""
    return register.reconcile_register(
        read_table(spark, data_dir, "devices"),
        filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed")),
        filter_usable_text_rows(read_table(spark, data_dir, "staged_rows")),
    )


def meter_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's root feeder, its depth and the total power of its leaf submeters."""
    power_rows = filter_usable_feed_rows(
        read_table(spark, data_dir, "meter_feed"), ["kW"]
    )
    return register.roll_up_tree(read_table(spark, data_dir, "devices"), power_rows)


def campus_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's data quality per building, per campus and for the whole fleet."""
    return fleet.roll_up_quality(
        read_table(spark, data_dir, "meter_feed"),
        read_table(spark, data_dir, "buildings"),
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each device's arrival delays, to determine when a day is ready to export."""
    usable_rows = filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed"))
    return fleet.measure_arrival_delays(filter_valid_times(usable_rows))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per point name, for use in range checks."""
    usable_rows = filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed"))
    return fleet.estimate_value_quantiles(usable_rows)


def approx_export_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row and cell counts of each device's export before running it."""
    return fleet.estimate_export_sizes(
        filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed"))
    )


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume devices in the feed that would dominate an export."""
    return fleet.find_heavy_devices(read_table(spark, data_dir, "meter_feed"))
