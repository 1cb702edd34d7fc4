"""Lag and row numbering that avoid sorting a whole table or key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.workspace import materialize


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column
) -> DataFrame:
    """Add the previous row's non-key columns to each row as ``previous_<name>``.

    ``order_col`` must be unique within ``keys``, and ``bucket`` must be non-decreasing in
    ``order_col``. The lag is computed per bucket, so a hot key is spread over as many tasks as it
    has buckets. The first row of each bucket is then matched with the last row of the previous
    bucket, using a window over one summary row per bucket.
    """
    columns = [name for name in df.columns if name not in keys]
    bucketed = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")

    row_window = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    non_first_rows = bucketed.select(
        *keys,
        *columns,
        *[F.lag(name).over(row_window).alias(f"previous_{name}") for name in columns],
    ).filter(F.isnotnull(f"previous_{order_col}"))

    bucket_bounds = bucketed.groupBy(*keys, "_bucket").agg(
        *[F.min_by(name, order_col).alias(name) for name in columns],
        *[F.max_by(name, order_col).alias(f"_last_{name}") for name in columns],
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    first_rows = bucket_bounds.select(
        *keys,
        *columns,
        *[
            F.lag(f"_last_{name}").over(bucket_window).alias(f"previous_{name}")
            for name in columns
        ],
    )
    return non_first_rows.unionByName(first_rows)


def with_previous_in_time(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``with_previous`` ordered by ``utc_time``, with daily buckets."""
    return with_previous(df, keys, "utc_time", F.col("utc_time").cast("date"))


def number_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add ``output_col``, a global 1-based row number ordered by ``order_cols``.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. Only per-partition statistics are collected to the driver. The sorted data is
    materialized first so that a retry cannot change the partition boundaries.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_cols).withColumns(id_cols))
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offset_entries, running_count = [], 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offset_entries += [F.lit(partition_id), F.lit(running_count + 1 - first_id)]
        running_count += row_count
    offset = F.create_map(*offset_entries).cast("map<int,bigint>")[F.col("_range")]
    return sorted_df.withColumn(output_col, F.col("_serial") + offset).drop(*id_cols)
