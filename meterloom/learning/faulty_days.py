"""Fault scoring for days of power data, trained on manually reviewed days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.learning.crossfit import cross_fit
from meterloom.model import DEVICE_KEY

_DEVICE_DAY_KEYS = [*DEVICE_KEY, "wall_date"]


def extract_day_features(power_rows: DataFrame) -> DataFrame:
    """Compute scale-invariant ``features`` per device-day to detect dead, stuck or spiking sensors."""
    reading = F.col("reading")
    repeats = F.col("repeats")
    daily_stats = (
        power_rows.groupBy(
            *DEVICE_KEY, F.col("wall_time").cast("date").alias("wall_date"), reading
        )
        .agg(F.count("*").alias("repeats"))
        .groupBy(*_DEVICE_DAY_KEYS)
        .agg(
            F.sum(repeats).alias("rows"),
            F.count("*").alias("values"),
            F.max(repeats).alias("commonest"),
            F.sum(F.when(reading == 0, repeats).otherwise(0)).alias("zeros"),
            F.min(reading).alias("low"),
            F.max(reading).alias("high"),
            F.avg(F.abs(reading)).alias("size"),
            F.avg(reading).alias("mean"),
            F.stddev_pop(reading).alias("spread"),
        )
    )

    def normalize_by_device_median(value: Column) -> Column:
        return F.try_divide(
            value, F.median(value).over(Window.partitionBy(*DEVICE_KEY))
        )

    row_count, mean = F.col("rows"), F.col("mean")
    features = F.array(
        F.col("values") / row_count,
        (F.col("commonest") - 1) / row_count,
        F.col("zeros") / row_count,
        F.try_divide("low", "size"),
        F.try_divide(F.greatest(F.col("high") - mean, mean - F.col("low")), "spread"),
        normalize_by_device_median(F.try_divide("high", "size")),
        normalize_by_device_median(F.col("high")),
        normalize_by_device_median(F.col("low")),
        normalize_by_device_median(row_count),
    )
    return daily_stats.select(*_DEVICE_DAY_KEYS, features.alias("features"))


def score_days(power_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each device-day with its latest review label, if any, and an out-of-fold fault ``score``."""
    latest_labels = (
        reviews.filter(F.col("faulty").isin(0, 1))
        .groupBy(*_DEVICE_DAY_KEYS)
        .agg(F.max_by("faulty", "review_id").alias("label"))
    )
    examples = extract_day_features(power_rows).join(
        latest_labels, _DEVICE_DAY_KEYS, "left"
    )
    return cross_fit(
        examples, _DEVICE_DAY_KEYS, classes=2, min_classes=2, depth=4
    ).select(
        *_DEVICE_DAY_KEYS,
        F.col("label").alias("faulty"),
        F.col("probabilities")[1].alias("score")
    )
