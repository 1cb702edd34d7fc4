"""Exact medians that never hold a whole group in one task, as ``median`` does."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.workspace import materialize

_ACCURACY = 10_000


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value: str, accuracy: int = _ACCURACY
) -> DataFrame:
    """The ``median`` of a non-null column per group; of an even count, the mean of the middle two.

    A mergeable sketch brackets the middle of every group of more than ``accuracy`` rows. Values
    outside the bracket are then moved onto its ends, where they keep their ranks but collapse into
    two counts, so only about ``6 / accuracy`` of a large group is ever sorted. ``rows`` is read
    twice.
    """
    margin = 3 / accuracy
    brackets = materialize(
        rows.groupBy(*keys)
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
                "bracket"
            ),
        )
        .filter(F.col("size") > accuracy)
    )
    clamped = F.least(F.greatest(value, F.get("bracket", 0)), F.get("bracket", 1))
    counts = (
        rows.join(brackets, list(keys), "left")
        .groupBy(*keys, clamped.alias("value"))
        .count()
    )

    group = Window.partitionBy(*keys)
    rank, half = F.col("last_rank"), F.col("size") / 2
    return (
        counts.withColumn("last_rank", F.sum("count").over(group.orderBy("value")))
        .withColumn("size", F.sum("count").over(group))
        .filter((rank >= half) & (rank - F.col("count") <= half))
        .groupBy(*keys)
        .agg(F.avg("value").alias("median"))
    )
