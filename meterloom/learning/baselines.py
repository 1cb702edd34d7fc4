"""Per-meter baseline models: temperature response and load imputation during outages.

Samples are first aggregated to hourly or 15-minute slots, so a meter's window partition is bounded
by its time range regardless of sampling rate. Missing slots never enter a window, so an outlier
date decades away only adds rows that are spread across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAY,
    HOUR,
    PACIFIC,
    QUARTER_HOUR,
    Clock,
    epoch_seconds,
    floor_time,
    from_epoch_seconds,
    is_weekend,
    local_time,
)
from meterloom.model import DEVICE_KEY
from meterloom.operators.skew import prepare_for_skew_join
from meterloom.workspace import materialize, scratch_folder

_MIN_VARIATION = 1e-6
_SLOTS_PER_DAY = DAY // QUARTER_HOUR


def fit_temperature_response(
    power: DataFrame,
    temperatures: DataFrame,
    clock: Clock = PACIFIC,
    min_pairs: int = 48,
) -> DataFrame:
    """Regress each meter's hourly load on temperature, with one intercept per local hour of day.

    Centring both variables on their hour-of-day means removes the intercepts, so each meter's
    exact least-squares slope is a ratio of two sums.
    """
    hour = floor_time(F.col("utc_time"), HOUR).alias("hour")
    loads = power.groupBy(*DEVICE_KEY, hour).agg(F.avg("reading").alias("load"))
    weather = temperatures.groupBy("building", hour).agg(
        F.avg("reading").alias("degrees")
    )
    load = F.col("load")
    degrees = F.col("degrees")
    slope = F.col("slope")
    meter_window = Window.partitionBy(*DEVICE_KEY)
    hour_window = Window.partitionBy(*DEVICE_KEY, "hour_of_day")
    centred = {
        name: F.col(name) - F.avg(name).over(hour_window)
        for name in ("load", "degrees")
    }
    sum_of_squares = F.sum(degrees * degrees).over(meter_window)
    return (
        loads.join(weather, ["building", "hour"])
        .withColumn("hour_of_day", F.hour(local_time(F.col("hour"), clock.zone)))
        .repartition(*DEVICE_KEY)
        .withColumns(centred)
        .withColumn(
            "slope",
            F.when(
                sum_of_squares >= _MIN_VARIATION,
                F.sum(degrees * load).over(meter_window) / sum_of_squares,
            ),
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count("*").alias("pairs"),
            F.max(slope).alias("kw_per_degree"),
            F.sqrt(F.avg((load - slope * degrees) ** 2)).alias("rmse"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def estimate_outages(
    power: DataFrame, clock: Clock = PACIFIC, min_dates: int = 5, holdout_rank: int = 3
) -> DataFrame:
    """Estimate each meter's load for its missing 15-minute slots and for one holdout date.

    The estimate is the meter's median for that local time of day and day type (weekday or weekend).
    It falls back to the median for that time across all days, then to the overall median. The
    holdout is the ``holdout_rank``-th most recent date with samples and is excluded from all medians.
    """
    slot = F.floor(epoch_seconds(F.col("utc_time")) / QUARTER_HOUR).alias("slot")
    loads = power.groupBy(*DEVICE_KEY, slot).agg(F.avg("reading").alias("actual_kw"))
    meter_window = Window.partitionBy(*DEVICE_KEY)
    recency_rank = F.row_number().over(meter_window.orderBy(F.desc("date")))
    with scratch_folder(power.sparkSession) as scratch:
        loads = materialize(_with_calendar_columns(loads, clock), scratch)
        dates = (
            loads.groupBy(*DEVICE_KEY, "date")
            .agg(F.min("slot").alias("first_slot"))
            .withColumns(
                {
                    "hidden": recency_rank == holdout_rank,
                    "dates": F.count("*").over(meter_window),
                }
            )
            .withColumn(
                "resumes_at",
                F.lag("first_slot").over(meter_window.orderBy(F.desc("date"))),
            )
            .filter(F.col("dates") >= min_dates)
        )
        loads = loads.join(materialize(dates, scratch), [*DEVICE_KEY, "date"])
        holdout_slots = loads.filter("hidden").select(*DEVICE_KEY, "slot", "actual_kw")
        target_slots = holdout_slots.unionByName(
            _find_missing_slots(loads), allowMissingColumns=True
        )
        median_loads = _compute_median_loads(loads.filter(~F.col("hidden")))
        time_of_day = F.col("time_of_day")
        weekend = F.col("weekend")
        by_time = F.col("by_time")
        estimate = F.coalesce(
            by_time[time_of_day][weekend.cast("int")], F.col("overall")
        )
        estimates = _with_calendar_columns(target_slots, clock).join(
            prepare_for_skew_join(median_loads), DEVICE_KEY
        )
        kind = F.when(F.isnull("actual_kw"), "outage").otherwise("test").alias("kind")
        return materialize(
            estimates.select(
                *DEVICE_KEY,
                "utc_time",
                kind,
                "actual_kw",
                estimate.alias("estimated_kw"),
            )
        )


def _with_calendar_columns(slots: DataFrame, clock: Clock) -> DataFrame:
    utc_time = F.col("utc_time")
    wall_time = local_time(utc_time, clock.zone)
    return slots.withColumn(
        "utc_time", from_epoch_seconds(F.col("slot") * QUARTER_HOUR)
    ).select(
        "*",
        wall_time.cast("date").alias("date"),
        F.pmod(epoch_seconds(wall_time), DAY).alias("time_of_day"),
        is_weekend(utc_time, clock.zone).alias("weekend"),
    )


def _compute_median_loads(loads: DataFrame) -> DataFrame:
    """Compute each meter's median load, ``overall`` and ``by_time`` of day for weekdays and weekends."""
    load = F.col("actual_kw")
    weekend = F.col("weekend")
    day_type_medians = [
        F.coalesce(F.median(F.when(cond, load)), F.median(load))
        for cond in (~weekend, weekend)
    ]
    time_medians = loads.groupBy(*DEVICE_KEY, "time_of_day").agg(
        F.array(*day_type_medians).alias("medians")
    )
    by_time = F.map_from_entries(F.collect_list(F.struct("time_of_day", "medians")))
    overall = loads.groupBy(*DEVICE_KEY).agg(
        F.percentile_approx(load, 0.5).alias("overall")
    )
    return (
        time_medians.groupBy(*DEVICE_KEY)
        .agg(by_time.alias("by_time"))
        .join(overall, DEVICE_KEY)
    )


def _find_missing_slots(loads: DataFrame) -> DataFrame:
    """Return the empty 15-minute slots between a meter's loads. Long gaps are repartitioned by day."""
    date_window = Window.partitionBy(*DEVICE_KEY, "date").orderBy("slot")
    first, last = F.col("first"), F.col("last")
    gaps = loads.select(
        *DEVICE_KEY,
        (F.col("slot") + 1).alias("first"),
        (F.coalesce(F.lead("slot").over(date_window), "resumes_at") - 1).alias("last"),
    )
    chunk_starts = F.explode(F.sequence(first, last, F.lit(_SLOTS_PER_DAY)))
    daily_chunks = gaps.filter(first <= last).withColumn("first", chunk_starts)
    num_partitions = int(loads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = F.explode(F.sequence(first, F.least(first + _SLOTS_PER_DAY - 1, last)))
    return daily_chunks.repartition(num_partitions, *DEVICE_KEY, first).select(
        *DEVICE_KEY, slots.alias("slot")
    )
