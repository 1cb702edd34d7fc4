"""Predict the units of a series from statistical features of its readings."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAY, PACIFIC, Clock, epoch_seconds, utc_offset
from meterloom.functions.units import POINTS_BY_UNIT, standard_units
from meterloom.learning.crossfit import cross_fit
from meterloom.model import SERIES_KEY

_DECIMAL_PLACES = range(3)


def _safe_correlation(value: Column, other: str) -> Column:
    """Like ``corr``, but return null instead of raising an error for a constant series."""
    return F.try_divide(
        F.covar_pop(value, other), F.stddev_pop(value) * F.stddev_pop(other)
    )


def extract_series_features(samples: DataFrame, clock: Clock = PACIFIC) -> DataFrame:
    """Compute the ``samples`` count and name-independent ``features`` of each series.

    The features describe magnitude, spread, resolution, trend and daily seasonality. They are
    moments of the asinh-scaled reading, which allow map-side aggregation and are robust to spikes.
    """
    reading = F.col("reading")
    level = F.col("level")
    seconds = F.col("seconds")
    angle = (seconds + utc_offset(seconds, clock.zone)) % DAY * (2 * math.pi / DAY)
    resolutions = [
        F.avg(
            (
                F.abs(reading * 10**decimals - F.rint(reading * 10**decimals)) < 1e-6
            ).cast("int")
        )
        for decimals in _DECIMAL_PLACES
    ]
    features = F.array(
        F.avg(level),
        F.stddev_pop(level),
        F.min(level),
        F.max(level),
        F.avg((reading == 0).cast("int")),
        *resolutions,
        *[_safe_correlation(level, other) for other in ("seconds", "night", "morning")],
        (F.max(seconds) - F.min(seconds)) / F.count("*"),
    )
    return (
        samples.withColumn("seconds", epoch_seconds(F.col("utc_time")))
        .withColumns(
            {"level": F.asinh(reading), "night": F.cos(angle), "morning": F.sin(angle)}
        )
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("samples"), features.alias("features"))
    )


def predict_units(
    samples: DataFrame, clock: Clock = PACIFIC, min_samples: int = 24
) -> DataFrame:
    """Predict units for each series with enough samples, training on those with standard names."""
    units = F.lit(list(POINTS_BY_UNIT))
    examples = (
        extract_series_features(samples, clock)
        .filter(F.col("samples") >= min_samples)
        .withColumn("known_units", standard_units(F.col("point_name")))
        .withColumn("label", F.array_position(units, F.col("known_units")) - 1)
    )
    confidence = F.array_max("probabilities")
    predicted_index = F.array_position("probabilities", confidence).cast("int")
    return cross_fit(examples, SERIES_KEY, len(POINTS_BY_UNIT)).select(
        *SERIES_KEY,
        "known_units",
        F.element_at(units, predicted_index).alias("predicted_units"),
        confidence.alias("confidence"),
    )
