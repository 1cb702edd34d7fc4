"""Estimate each series' normal range by iterative sigma clipping until no outliers remain.

The number of iterations is not known in advance. A series within the size threshold runs all of
them in one task. A larger series stays distributed: only its bounds are updated, and each iteration
is one aggregation over the samples within them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.model import SERIES_KEY
from meterloom.workspace import materialize, scratch_folder

_SUMMARY_SCHEMA = "kept bigint, rounds int, mean_reading double, min_reading double, max_reading double"
_SUMMARY_TYPE = pa.struct(
    {"kept": pa.int64(), "rounds": pa.int32()}
    | dict.fromkeys(("mean_reading", "min_reading", "max_reading"), pa.float64())
)


def clip_outliers(
    samples: DataFrame,
    num_stddevs: float = 3,
    tolerance: float = 1e-6,
    task_samples: int = 1_000_000,
) -> DataFrame:
    """Sigma-clip each series and summarize the remaining samples.

    Retained samples are within ``num_stddevs`` standard deviations plus ``tolerance`` of their own
    mean. ``rounds`` counts the iterations that removed at least one sample.
    """
    with scratch_folder(samples.sparkSession) as scratch:
        values = materialize(samples.select(*SERIES_KEY, "reading"), scratch)
        series_sizes = values.groupBy(*SERIES_KEY).agg(F.count("*").alias("samples"))
        large_series = materialize(
            series_sizes.filter(F.col("samples") > task_samples), scratch
        )
        ranges = _clip_in_tasks(
            values.join(large_series, SERIES_KEY, "left_anti"), num_stddevs, tolerance
        )
        if not large_series.isEmpty():
            ranges = ranges.unionByName(
                _clip_distributed(values, large_series, num_stddevs, tolerance, scratch)
            )
        ranges = materialize(ranges)
    return ranges.select(
        *SERIES_KEY,
        "kept",
        (F.col("samples") - F.col("kept")).alias("discarded"),
        "rounds",
        "mean_reading",
        "min_reading",
        "max_reading",
    )


def _clip(values: np.ndarray, num_stddevs: float, tolerance: float) -> tuple:
    iterations = 0
    while True:
        inliers = values[
            ~(np.abs(values - values.mean()) > num_stddevs * values.std() + tolerance)
        ]
        if len(inliers) == len(values):
            return len(values), iterations, values.mean(), values.min(), values.max()
        values, iterations = inliers, iterations + 1


def _clip_in_tasks(
    values: DataFrame, num_stddevs: float, tolerance: float
) -> DataFrame:
    @F.arrow_udf(_SUMMARY_SCHEMA)
    def summarize(series: pa.Array) -> pa.Array:
        summaries = [
            _clip(readings.values.to_numpy(), num_stddevs, tolerance)
            for readings in series
        ]
        return pa.array(summaries, _SUMMARY_TYPE)

    readings_by_series = values.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("samples"), F.collect_list("reading").alias("readings")
    )
    summarized = readings_by_series.withColumn("summary", summarize("readings"))
    return summarized.select(*SERIES_KEY, "samples", "summary.*")


def _clip_distributed(
    values: DataFrame,
    series_sizes: DataFrame,
    num_stddevs: float,
    tolerance: float,
    scratch: str,
) -> DataFrame:
    reading = F.col("reading")
    mean = F.col("mean_reading")
    threshold = F.col("reach")

    def summarize(inliers: DataFrame) -> DataFrame:
        return inliers.groupBy(*SERIES_KEY, "samples", "rounds").agg(
            F.count("*").alias("kept"),
            F.avg(reading).alias("mean_reading"),
            F.min(reading).alias("min_reading"),
            F.max(reading).alias("max_reading"),
            (num_stddevs * F.stddev_pop(reading) + tolerance).alias("reach"),
        )

    has_outliers = (
        F.greatest(F.col("max_reading") - mean, mean - F.col("min_reading")) > threshold
    )
    is_within_bounds = reading.between(F.col("min_reading"), F.col("max_reading"))
    is_inlier = is_within_bounds & (F.abs(reading - mean) <= threshold)
    unclipped = values.join(series_sizes, SERIES_KEY).withColumn("rounds", F.lit(0))
    state = materialize(summarize(unclipped), scratch)
    while not state.filter(has_outliers).isEmpty():
        inliers = values.join(state.filter(has_outliers), SERIES_KEY).filter(is_inlier)
        updated_state = summarize(inliers.withColumn("rounds", F.col("rounds") + 1))
        state = materialize(
            updated_state.unionByName(state.filter(~has_outliers)), scratch
        )
    return state.drop("reach")
