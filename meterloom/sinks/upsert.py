"""Weekly partitioning helpers that let upserts avoid full table scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upsert targets are partitioned by week, so a late-arriving row requires scanning only one week.
WEEK_COLUMN = "utc_week"


def week_of(time: Column) -> Column:
    """Return the Monday on or before ``time``."""
    return F.trunc(time.cast("date"), "week")


def with_week(df: DataFrame, time: Column) -> DataFrame:
    """Add ``WEEK_COLUMN``: the Monday on or before ``time``."""
    return df.withColumn(WEEK_COLUMN, week_of(time))
