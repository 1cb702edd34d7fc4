"""Reshape readings from long to wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import PACIFIC, Clock
from meterloom.model import DEVICE_KEY
from meterloom.operators.samples import filter_valid_times
from meterloom.operators.weeks import TASK_COLUMN, union_and_partition_by_week
from meterloom.sinks.upsert import with_week


def average_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, min and max of readings per ``keys``, including counter readings.

    Null readings are ignored. Groups whose mean is NaN (e.g. from opposite infinities) are
    dropped.
    """
    return (
        readings.filter(F.isnotnull("reading"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("source_rows"),
            F.avg("reading").alias("reading"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
        )
        .filter(~F.isnan("reading"))
    )


def pivot_wide(
    readings: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    pivot_col: str = "point_name",
    value_col: str = "reading",
) -> DataFrame:
    """Pivot to one row per ``keys`` with the mean of each selected point.

    ``columns`` maps points to output column names. Groups with no value for any selected point are
    omitted. Conditional aggregation needs a single shuffle with map-side aggregation, whereas
    ``pivot`` needs two.
    """
    names = [*keys, *columns.values()]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"Column names must differ by more than case: {names}")
    means = [
        F.avg(F.when(F.col(pivot_col) == pivot_value, F.col(value_col))).alias(name)
        for pivot_value, name in columns.items()
    ]
    filtered = readings.filter(F.col(pivot_col).isin(*columns) & F.isnotnull(value_col))
    return filtered.groupBy(*keys).agg(*means)


def collect_points_by_time(usable: DataFrame, clock: Clock = PACIFIC) -> DataFrame:
    """Collect point names and readings into arrays, one row per device and corrected timestamp.

    ``spellings`` and ``files`` count the distinct timestamp strings and files merged into the row.
    """
    group_keys = [TASK_COLUMN, *DEVICE_KEY, "wall_time"]
    time = F.col("wall_time")
    dims = ["point_name", "time_text", "file_id"]
    df = usable.select(
        *DEVICE_KEY, time, *dims, "reading", time.cast("date").alias("day")
    )
    value_cols = ["wall_time", "time_text", "reading"]
    # Aggregate each dimension separately to avoid collecting a set of file IDs. Grouping sets would
    # aggregate before the shuffle, in a hash table up to three times the size of a task's input.
    dim_cols = [
        F.when(F.col("facet") == i, F.col(name)).alias(name)
        for i, name in enumerate(dims)
    ]
    by_dimension = (
        union_and_partition_by_week(
            [with_week(df, time)], [*DEVICE_KEY, "day"], value_cols
        )
        .withColumn("facet", F.explode(F.lit(list(range(len(dims))))))
        .groupBy(*group_keys, *dim_cols)
        .agg(F.avg("reading").alias("reading"))
    )
    cell = F.when(F.isnotnull("point_name"), F.struct("point_name", "reading"))
    aggregated = by_dimension.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(cell)).alias("cells"),
        F.count("time_text").alias("spellings"),
        F.count("file_id").alias("files"),
    )
    return filter_valid_times(aggregated, clock).select(
        *DEVICE_KEY,
        "utc_time",
        F.col("cells.point_name").alias("point_names"),
        F.col("cells.reading").alias("readings"),
        "spellings",
        "files",
    )
