"""Add a column whose expensive expression is evaluated only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but avoids re-evaluating ``expr`` in downstream filters and joins.

    Catalyst pushes a filter below a plain projection by inlining the whole expression once per
    reference. A single-element ``explode`` blocks that pushdown while staying within whole-stage
    codegen, and filters on other columns can still be pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
