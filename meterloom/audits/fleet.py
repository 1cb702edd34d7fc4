"""Fleet-wide volume and data quality metrics for the feed, each computed in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAY, HOUR, PACIFIC, Clock, elapsed_seconds
from meterloom.functions.units import is_unknown_point
from meterloom.model import DEVICE_KEY
from meterloom.operators.cleaning import drop_null_keys
from meterloom.operators.samples import is_usable
from meterloom.operators.timestamps import with_corrected_time

UNASSIGNED_CAMPUS = "unassigned"
# 2**13 HyperLogLog registers give a standard error of about 1.2% in 4 KB per device.
_SKETCH_BITS = 13
# The quantile rank error is at most 1 / 5000 of a point's row count.
_QUANTILE_ACCURACY = 5000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def roll_up_quality(
    feed: DataFrame, buildings: DataFrame, clock: Clock = PACIFIC
) -> DataFrame:
    """Count usable, null-timestamp and unknown-point rows at building, campus and fleet grain."""
    usable = F.col("usable")
    counts = {
        "source_rows": F.count("*"),
        "usable_rows": F.count_if(usable),
        "untimed_rows": F.count_if(usable & F.isnull("utc_time")),
        "unknown_rows": F.count_if(usable & is_unknown_point(F.col("point_name"))),
        "device_count": F.bool_or(usable).cast("int"),
    }
    device_metrics = (
        with_corrected_time(drop_null_keys(feed, ["building"]), clock)
        .withColumn("usable", is_usable())
        .groupBy(*DEVICE_KEY)
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    grain = F.lit(["building", "campus", "fleet"])[
        F.grouping("campus") + F.grouping("building")
    ]
    return (
        device_metrics.join(buildings.select("building", "campus"), "building", "left")
        .fillna(UNASSIGNED_CAMPUS, ["campus"])
        .rollup("campus", "building")
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in counts])
        .fillna("", ["campus", "building"])
        .select("grain", "campus", "building", *counts)
    )


def estimate_value_quantiles(usable_rows: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile reading per point name with a mergeable sketch."""
    quantiles = F.percentile_approx(
        "reading", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return usable_rows.groupBy("point_name").agg(
        F.count("*").alias("source_rows"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def estimate_export_sizes(usable_rows: DataFrame) -> DataFrame:
    """Estimate the row and cell counts of each device's export, shuffling only HLL sketches."""

    def estimate_distinct_count(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    return usable_rows.groupBy(*DEVICE_KEY).agg(
        F.count("*").alias("source_rows"),
        estimate_distinct_count("wall_time").alias("wide_rows"),
        estimate_distinct_count("wall_time", "point_name").alias("cells"),
    )


def measure_arrival_delays(readings: DataFrame) -> DataFrame:
    """Count each device's rows by the delay between corrected event time and arrival time.

    ``early`` rows indicate a clock that runs ahead, or a misconfigured time zone or shift.
    """
    delay = F.col("delay")
    return (
        readings.withColumn(
            "delay", elapsed_seconds(F.col("utc_time"), F.col("received_at"))
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay.between(0, HOUR)).alias("within_hour"),
            F.count_if((delay > HOUR) & (delay <= DAY)).alias("within_day"),
            F.count_if(delay > DAY).alias("later"),
            (F.max(delay) / HOUR).alias("max_delay_hours"),
        )
    )


def find_heavy_devices(feed: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find devices that account for at least ``min_percent`` percent of all rows.

    Counts aggregate map-side into one number per device, so an exact count costs no more here than
    a sketch would.
    """
    row_count = F.col("estimated_rows")
    counts = (
        drop_null_keys(feed)
        .groupBy(*DEVICE_KEY)
        .agg(F.count("*").alias("estimated_rows"))
    )
    with_total = counts.withColumn("total_rows", counts.agg(F.sum(row_count)).scalar())
    return with_total.filter(100 * row_count >= min_percent * F.col("total_rows"))
