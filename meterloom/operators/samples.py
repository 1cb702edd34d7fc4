"""Build samples. A *sample* is the mean of a series' usable readings at one corrected timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.cells import is_finite
from meterloom.functions.clock import PACIFIC, Clock
from meterloom.model import FILE_SERIES_KEY, SERIES_KEY
from meterloom.operators.cleaning import all_not_null, complete_rows, with_reading
from meterloom.operators.timestamps import with_corrected_time, with_wall_time
from meterloom.operators.weeks import TASK_COLUMN, union_and_partition_by_week
from meterloom.options import DEFAULTS, Options
from meterloom.sinks.upsert import WEEK_COLUMN, with_week


def is_usable() -> Column:
    """Check that a typed row has a non-null series key, a wall time and a finite reading."""
    return all_not_null([*SERIES_KEY, "wall_time", "reading"]) & is_finite(
        F.col("reading")
    )


def filter_usable_feed_rows(
    feed: DataFrame, points: Sequence[str] | None = None
) -> DataFrame:
    """Keep the usable typed rows, optionally restricted to ``points``."""
    usable = feed.filter(is_usable())
    return (
        usable if points is None else usable.filter(F.col("point_name").isin(*points))
    )


def filter_usable_text_rows(df: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Parse ``wall_time`` and ``reading`` from text rows and keep the usable rows."""
    return with_wall_time(with_reading(complete_rows(df, options.null_tokens))).filter(
        is_usable()
    )


def filter_valid_times(df: DataFrame, clock: Clock = PACIFIC) -> DataFrame:
    """Add ``utc_time`` and drop rows without one, such as nonexistent or ambiguous wall times."""
    return (
        with_corrected_time(df, clock)
        .filter(F.isnotnull("utc_time"))
        .drop("clock_status")
    )


def to_samples(
    usable: DataFrame, keys: Sequence[str], clock: Clock = PACIFIC
) -> DataFrame:
    """Average usable rows into ``keys``, ``reading``, ``source_rows`` and ``utc_time``.

    Distinct wall times never map to the same corrected timestamp, so rows are averaged first and
    the correction runs once per sample. Weekly row counts are computed eagerly, and each output
    partition holds a bounded number of samples from a short time range.
    """
    value_cols = ["wall_time", "reading"]
    weekly = with_week(usable.select(*keys, *value_cols), F.col("wall_time"))
    means = (
        union_and_partition_by_week([weekly], keys, value_cols)
        .groupBy(TASK_COLUMN, *keys, "wall_time")
        .agg(F.avg("reading").alias("reading"), F.count("*").alias("source_rows"))
    )
    return filter_valid_times(means, clock).drop(TASK_COLUMN, "wall_time")


def feed_samples(
    feed: DataFrame, points: Sequence[str] | None = None, clock: Clock = PACIFIC
) -> DataFrame:
    """Build samples from typed readings, returning the series key, ``reading`` and ``utc_time``."""
    return to_samples(filter_usable_feed_rows(feed, points), SERIES_KEY, clock).drop(
        "source_rows"
    )


def file_samples(df: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Build per-file samples from text rows, merging equal timestamps regardless of format."""
    return to_samples(
        filter_usable_text_rows(df, options), FILE_SERIES_KEY, options.clock
    )


def latest_corrections(feed: DataFrame, clock: Clock = PACIFIC) -> DataFrame:
    """Like ``feed_samples``, but deduplicate by highest ``reading_id`` instead of averaging."""
    grouped = filter_usable_feed_rows(feed).groupBy(*SERIES_KEY, "wall_time")
    latest = grouped.agg(F.max_by("reading", "reading_id").alias("reading"))
    return filter_valid_times(latest, clock).drop("wall_time")
