"""Helpers for joining aggregates to skewed data, where one key may hold a third of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 1024
# With a few string and numeric columns, this many rows yields a hash table of tens of megabytes.
_MAX_BROADCAST_ROWS = 500_000


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one partition.

    Each entry in ``aggs`` pairs ``F.min``, ``F.max`` or ``F.sum`` with its input column. Groups are
    salted by a hash of ``spread_by``, and the partial aggregates are merged and joined back on the
    salted key. Rows with a null key are dropped.
    """
    salted_keys = [*keys, "_salt"]
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), _SALT_BUCKETS))
    partial_aggs = salted.groupBy(*salted_keys).agg(
        *[agg_func(column).alias(name) for name, (agg_func, column) in aggs.items()]
    )
    group_window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_func(name).over(group_window) for name, (agg_func, _) in aggs.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), salted_keys).drop("_salt")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that AQE can apply its skew join optimization.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. An aggregate
    on the join key is already partitioned by that key, so it needs an explicit shuffle to qualify.
    """
    return aggregated.hint("rebalance")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow, materialized DataFrame for broadcast if it is within the row limit.

    Broadcasting avoids shuffling the other side of the join, regardless of its skew.
    """
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df
