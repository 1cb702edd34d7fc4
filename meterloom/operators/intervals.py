"""Sweep-line operators that merge intervals and count overlaps without a self-join.

Windows process one row per *distinct* interval of a key, so the date range bounds their size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_island_start(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, reach: Column
) -> DataFrame:
    """Add ``stretch_start``, the start of each interval's island (gaps-and-islands).

    An interval extends an island if it starts no later than ``reach`` after the island's end.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    running_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = F.when(
        running_end.isNull() | (F.col(start) > running_end + reach), F.col(start)
    )
    return intervals.withColumn("stretch_start", island_start).withColumn(
        "stretch_start", F.max("stretch_start").over(window)
    )


def count_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count overlaps for each distinct ``start_date`` to ``end_date`` interval within a key.

    ``overlapping`` counts the other rows that share at least one date, ``identical`` counts those
    with the same bounds, and ``shared_days`` counts the days also covered by another row.
    """
    interval_key = [*keys, "start_date", "end_date"]
    opens, copies = F.col("opens"), F.col("copies")
    events = (
        intervals.groupBy(*interval_key)
        .agg(F.count("*").alias("copies"))
        .withColumn("opens", F.explode(F.lit([True, False])))
        .withColumn(
            "date",
            F.when(opens, F.col("start_date")).otherwise(F.date_add("end_date", 1)),
        )
    )
    # Close events sort before open events on the same date because the closing date is exclusive.
    window = Window.partitionBy(*keys).orderBy(
        "date", "opens", "start_date", "end_date"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coverage = F.lag(F.col("opened") - F.col("closed")).over(window)
    shared_days = F.when(
        coverage > 1, F.datediff("date", F.lag("date").over(window))
    ).otherwise(0)
    running_totals = (
        events.withColumns(
            {
                "opened": F.sum(F.when(opens, copies).otherwise(0)).over(
                    running_window
                ),
                "closed": F.sum(F.when(opens, 0).otherwise(copies)).over(
                    running_window
                ),
            }
        )
        .withColumn("shared", shared_days)
        .withColumn("shared", F.sum("shared").over(running_window))
    )
    return running_totals.groupBy(*interval_key).agg(
        (F.max("opened") - F.min("closed") - 1).alias("overlapping"),
        (F.max(copies) - 1).alias("identical"),
        (F.max("shared") - F.min("shared")).alias("shared_days"),
    )
