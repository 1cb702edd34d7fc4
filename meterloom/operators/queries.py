"""Export steps as reports over a directory of tables: cleaning, timestamps, pivots and units."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.cells import format_number, is_finite
from meterloom.functions.clock import HOUR, PACIFIC, floor_time, time_label
from meterloom.model import (
    DEVICE_KEY,
    FILE_DEVICE_KEY,
    FILE_SERIES_KEY,
    MAIN_POINTS,
    SERIES_KEY,
)
from meterloom.operators import cleaning, layout, reshape, timestamps, units
from meterloom.operators.samples import filter_usable_feed_rows, filter_usable_text_rows
from meterloom.sources.tables import read_table

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    non_null = df.filter(F.isnotnull(column))
    return non_null.groupBy(column).agg(F.count("*").alias("source_rows"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that have a device key, with nulls normalized and values parsed."""
    return cleaning.clean_rows(read_table(spark, data_dir, "staged_rows"))


def infer_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged file's columns are numeric, and their first non-numeric cell."""
    return cleaning.profile_numeric_columns(read_table(spark, data_dir, "staged_rows"))


def coerce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with each file's all-numeric columns cast to numbers."""
    column_map = {
        "building": "building_number",
        "device": "device_number",
        "time_text": "time_number",
        "point_name": "point_number",
        "value_text": "value_number",
    }
    converted = cleaning.coerce_within_files(
        read_table(spark, data_dir, "staged_rows"), column_map
    )
    return converted.select(
        "file_id", "row_no", *chain.from_iterable(column_map.items())
    )


def row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed from each staged file by null keys, null values and averaging."""
    return cleaning.count_row_outcomes(read_table(spark, data_dir, "staged_rows"))


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct staged numeric value with its formatted export string."""
    value_counts = _count_by_value(
        read_table(spark, data_dir, "staged_rows"), "value_text"
    )
    return (
        cleaning.with_reading(value_counts)
        .filter(F.isnotnull("reading"))
        .select(
            "value_text",
            "source_rows",
            format_number(F.col("reading")).alias("formatted"),
        )
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct staged timestamp string, flagging UTC offsets and malformed values."""
    staged = cleaning.normalize_nulls(
        read_table(spark, data_dir, "staged_rows"), ["time_text"]
    )
    return timestamps.with_wall_time(_count_by_value(staged, "time_text")).select(
        "time_text",
        "source_rows",
        timestamps.time_text_status().alias("status"),
        "wall_time",
    )


def correct_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localize and shift each distinct wall time in the feed, and format it with its UTC offset."""
    time_counts = _count_by_value(
        read_table(spark, data_dir, "meter_feed"), "wall_time"
    )
    return timestamps.with_corrected_time(time_counts).select(
        "wall_time",
        "source_rows",
        F.col("clock_status").alias("status"),
        "utc_time",
        time_label(F.col("utc_time"), PACIFIC.zone).alias("time_label"),
    )


def localize_by_building_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each building's distinct wall times using that building's time zone."""
    times = read_table(spark, data_dir, "meter_feed").select("building", "wall_time")
    distinct_times = cleaning.drop_null_keys(times, times.columns).distinct()
    buildings = read_table(spark, data_dir, "buildings")
    return timestamps.localize_by_building(distinct_times, buildings).select(
        "building",
        "wall_time",
        "zone_used",
        F.col("clock_status").alias("status"),
        "utc_time",
        "offset_minutes",
    )


def mean_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max of staged readings per file, series and timestamp string."""
    complete = cleaning.complete_rows(read_table(spark, data_dir, "staged_rows"))
    group_keys = [*FILE_DEVICE_KEY, "time_text", "point_name"]
    return reshape.average_readings(cleaning.with_reading(complete), group_keys)


def wide_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each device's main points into columns, with corrected timestamps."""
    usable = filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed"))
    wide = reshape.pivot_wide(usable, [*DEVICE_KEY, "wall_time"], MAIN_POINTS)
    return timestamps.with_corrected_time(wide).select(
        *DEVICE_KEY, "wall_time", "utc_time", *MAIN_POINTS.values()
    )


def wide_rows_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged files into one row per device and timestamp, with all reported points."""
    return reshape.collect_points_by_time(
        filter_usable_text_rows(read_table(spark, data_dir, "staged_rows"))
    )


def pivot_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean event values by type into one row per user and hour, with corrected timestamps."""
    columns = {event_type: f"mean_{event_type}" for event_type in EVENT_TYPES}
    events = (
        cleaning.drop_null_keys(
            read_table(spark, data_dir, "events"), ["user_id", "ts"]
        )
        .filter(is_finite(F.col("value")))
        .withColumn("wall_hour", floor_time(F.col("ts"), HOUR))
    )
    wide = reshape.pivot_wide(
        events, ["user_id", "wall_hour"], columns, "event_type", "value"
    )
    return timestamps.with_corrected_time(wide, wall_time="wall_hour").select(
        "user_id", "wall_hour", "utc_time", *columns.values()
    )


def device_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged device's column layout, including points listed only in its units file."""
    points = layout.distinct_points(read_table(spark, data_dir, "staged_rows"))
    return layout.with_positions(points).select(
        *FILE_SERIES_KEY, "units_position", "column_position", "complete_rows"
    )


def folder_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with the same concatenated name, whose exports could overwrite each other."""
    return layout.find_colliding_devices(read_table(spark, data_dir, "staged_rows"))


def export_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each export's dates, folder and row counts, and whether it survives deduplication."""
    line_key = F.when(F.col("complete_rows") > 0, F.col("time_text"))
    exports = layout.list_exports(
        read_table(spark, data_dir, "staged_rows"),
        F.count_distinct(line_key).alias("data_rows"),
    )
    return layout.with_survivor_flag(exports).select(
        *FILE_DEVICE_KEY,
        "source_rows",
        "data_rows",
        "start_date",
        "end_date",
        "folder",
        "survives",
    )


def unit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard units catalog with user overrides applied."""
    return units.merge_catalog(read_table(spark, data_dir, "unit_overrides"))


def lookup_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series in the feed with its engineering units, or null for unknown points."""
    series = (
        cleaning.drop_null_keys(read_table(spark, data_dir, "meter_feed"), SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("source_rows"),
            F.min("reading_id").alias("first_reading_id"),
        )
    )
    return units.with_units(
        series, read_table(spark, data_dir, "unit_overrides")
    ).select(*SERIES_KEY, "units", "source_rows", "first_reading_id")


def unknown_point_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the point names missing from the standard catalog, per staged file and device."""
    points = layout.distinct_points(read_table(spark, data_dir, "staged_rows"))
    return units.list_unknown_points(points)
