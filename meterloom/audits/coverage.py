"""Time coverage audits: covered date ranges, overlaps, and feed gaps that can be backfilled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import MINUTE, PACIFIC, Clock, add_seconds, local_date
from meterloom.model import DEVICE_KEY, FILE_DEVICE_KEY, SERIES_KEY
from meterloom.operators.intervals import count_overlaps, with_island_start
from meterloom.operators.ordering import with_previous_in_time
from meterloom.operators.skew import prepare_for_skew_join

_DATES = ["start_date", "end_date"]


def find_overlaps(exports: DataFrame) -> DataFrame:
    """Return exports whose dates overlap another export of the same device, with overlap counts."""
    overlaps = count_overlaps(exports, DEVICE_KEY).filter(F.col("overlapping") > 0)
    return exports.join(prepare_for_skew_join(overlaps), [*DEVICE_KEY, *_DATES]).select(
        *FILE_DEVICE_KEY, *_DATES, "overlapping", "identical", "shared_days"
    )


def merge_date_ranges(exports: DataFrame) -> DataFrame:
    """Merge each device's exports into contiguous date ranges and measure the gap after each."""
    by_start = exports.groupBy(*DEVICE_KEY, "start_date").agg(
        F.max("end_date").alias("end_date"), F.count("*").alias("exports")
    )
    next_start = F.lead("start_date").over(
        Window.partitionBy(*DEVICE_KEY).orderBy("start_date")
    )
    return (
        with_island_start(by_start, DEVICE_KEY, *_DATES, reach=F.lit(1))
        .groupBy(*DEVICE_KEY, F.col("stretch_start").alias("start_date"))
        .agg(F.max("end_date").alias("end_date"), F.sum("exports").alias("exports"))
        .withColumn("days_to_next", F.datediff(next_start, "end_date") - 1)
    )


def find_gaps(samples: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``threshold_minutes`` between consecutive samples of each series."""
    start = F.col("previous_utc_time")
    end = F.col("utc_time")
    return (
        with_previous_in_time(samples.select(*SERIES_KEY, "utc_time"), SERIES_KEY)
        .filter(end > add_seconds(start, threshold_minutes * MINUTE))
        .select(
            *SERIES_KEY,
            start.alias("gap_start"),
            end.alias("gap_end"),
            (end - start).cast("interval minute").cast("long").alias("gap_minutes"),
        )
    )


def measure_gap_coverage(gaps: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the distinct timestamps and files with readings strictly inside each gap.

    The range join is bucketed by day. A day contains few gaps, so each row needs few comparisons
    regardless of the length of its series.
    """
    days = F.sequence(F.col("gap_start").cast("date"), F.col("gap_end").cast("date"))
    gap_days = gaps.withColumns(
        {"day": F.explode(days), "series": F.struct(*SERIES_KEY)}
    )
    time = F.col("utc_time")
    candidates = readings.select(
        F.struct(*SERIES_KEY).alias("offered_series"), time, "file_id"
    )
    join_condition = (
        (F.col("series") == F.col("offered_series"))
        & (F.col("day") == time.cast("date"))
        & (time > F.col("gap_start"))
        & (time < F.col("gap_end"))
    )
    by_gap = gap_days.join(candidates, join_condition, "left").groupBy(*gaps.columns)
    return by_gap.agg(
        F.count_distinct(time).alias("fill_times"),
        F.count_distinct("file_id").alias("fill_files"),
    )


def find_missing_days(readings: DataFrame, clock: Clock = PACIFIC) -> DataFrame:
    """Find local date ranges with no data between each device's first and last reading."""
    date = F.col("date")
    covered_dates = readings.select(
        *DEVICE_KEY, local_date(F.col("utc_time"), clock.zone).alias("date")
    )
    return (
        covered_dates.distinct()
        .withColumn(
            "resumes", F.lead(date).over(Window.partitionBy(*DEVICE_KEY).orderBy(date))
        )
        .select(
            *DEVICE_KEY,
            F.date_add(date, 1).alias("start_date"),
            F.date_sub("resumes", 1).alias("end_date"),
            (F.datediff("resumes", date) - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )
