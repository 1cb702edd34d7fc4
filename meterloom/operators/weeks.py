"""Repartition rows into size-bounded partitions that each cover a short time range."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.bundles import pack_rows, estimate_partition_count, unpack_rows
from meterloom.sinks.upsert import WEEK_COLUMN

TASK_COLUMN = "_task"


def count_rows_by_week(*dfs: DataFrame) -> Counter[str]:
    """Count rows per ``WEEK_COLUMN`` value. Only the counts are collected to the driver."""
    weeks = reduce(DataFrame.union, (df.select(WEEK_COLUMN) for df in dfs))
    counts = (
        weeks.groupBy(WEEK_COLUMN)
        .count()
        .select(F.col(WEEK_COLUMN).cast("string"), "count")
    )
    return Counter(dict(counts.collect()))


def union_and_partition_by_week(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    value_columns: Sequence[str],
    week_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Union DataFrames by name and co-locate rows with the same ``keys`` and ``WEEK_COLUMN``.

    Large weeks are split across partitions and small weeks share one. ``TASK_COLUMN`` holds the
    partition ID, so aggregations and windows keyed on it need no further shuffle, and neither does
    a write partitioned by week. ``value_columns`` vary from row to row and are packed into bundles
    for the shuffle; every DataFrame must contain the first of them. The inputs are scanned twice
    unless ``week_counts`` (from ``count_rows_by_week``) is provided.
    """
    week_counts = count_rows_by_week(*dfs) if week_counts is None else week_counts
    weeks = sorted(filter(None, week_counts))
    total_rows = max(sum(week_counts.values()), 1)
    offsets = accumulate((week_counts[week] for week in weeks), initial=0)
    ranges_json = json.dumps(
        {week: [offset, week_counts[week]] for week, offset in zip(weeks, offsets)}
    )
    week_range = F.try_element_at(
        F.from_json(F.lit(ranges_json), "map<string, array<bigint>>"),
        F.col(WEEK_COLUMN).cast("string"),
    )
    position = F.zeroifnull(week_range[0] + F.pmod(F.xxhash64(*keys), week_range[1]))
    num_partitions = estimate_partition_count(dfs[0].sparkSession, total_rows)

    packed_dfs = [
        pack_rows(df, [name for name in value_columns if name in df.columns])
        for df in dfs
    ]
    bundles = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), packed_dfs
    )
    assigned = bundles.withColumn(
        TASK_COLUMN, F.floor(position * num_partitions / total_rows).cast("int")
    )
    return unpack_rows(
        assigned.repartitionById(num_partitions, TASK_COLUMN), value_columns
    )
