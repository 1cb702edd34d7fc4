"""Detect stuck sensors and spikes in readings."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterloom.functions.clock import DAY, HOUR, add_seconds
from meterloom.model import SERIES_KEY
from meterloom.operators.weeks import TASK_COLUMN, union_and_partition_by_week
from meterloom.sinks.upsert import WEEK_COLUMN, week_of
from meterloom.workspace import materialize


def _with_run_number(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Number the runs of consecutive equal ``reading`` values, starting at 1."""
    has_changed = ~F.col("reading").eqNullSafe(F.lag("reading").over(window))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run", has_changed).withColumn(
        "run", F.count_if("run").over(running_window)
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 8, min_hours: int = 2
) -> DataFrame:
    """Find long runs of a repeated value; ``readings`` must have one row per series and timestamp.

    Runs are first detected within each day. Only a day's first and last runs can cross midnight, so
    the window that merges them processes at most two short runs per day, plus the long ones.
    """
    is_long = (F.col("readings") >= min_readings) & (
        F.col("run_end") >= add_seconds(F.col("run_start"), min_hours * HOUR)
    )
    day_key = [*SERIES_KEY, "day"]
    day_window = Window.partitionBy(*day_key).orderBy("utc_time")
    daily_runs = (
        _with_run_number(
            readings.withColumn("day", F.col("utc_time").cast("date")), day_window
        )
        .withColumn("ends_day", F.lead("utc_time").over(day_window).isNull())
        .groupBy(*day_key, "run", "reading")
        .agg(
            F.min("utc_time").alias("run_start"),
            F.max("utc_time").alias("run_end"),
            F.count("*").alias("readings"),
            F.bool_or("ends_day").alias("ends_day"),
        )
        .filter(is_long | (F.col("run") == 1) | F.col("ends_day"))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("run_start")
    is_continuation = (F.col("run") == 1) & F.col("reading").eqNullSafe(
        F.lag("reading").over(series_window)
    )
    return (
        daily_runs.withColumn("opening", F.when(~is_continuation, F.col("run_start")))
        .withColumn("run_start", F.max("opening").over(series_window))
        .groupBy(*SERIES_KEY, "run_start")
        .agg(
            F.max("run_end").alias("run_end"),
            F.sum("readings").alias("readings"),
            F.max("reading").alias("reading"),
        )
        .filter(is_long)
    )


def _running_moments(values: Column, window: WindowSpec) -> Column:
    """Return the running count, mean and sum of squared deviations; all zero for an empty frame."""
    count = F.count(values).over(window)
    return F.struct(
        count.alias("n"),
        F.zeroifnull(F.avg(values).over(window)).alias("mean"),
        F.zeroifnull(F.var_pop(values).over(window) * count).alias("squares"),
    )


def with_rolling_stats(samples: DataFrame) -> DataFrame:
    """Add ``history_samples``, ``history_mean`` and ``history_sd`` over the preceding 24 hours.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense series. Instead,
    each sample is replicated into the next day, and two running frames cover the rest of the
    previous day and the current day so far. Their moments are merged without subtracting sums.
    Only the last day of each week is replicated before the shuffle; the others are replicated after.
    """
    is_today = F.col("is_today")
    reading = F.col("reading")
    aligned_time = F.when(is_today, F.col("utc_time")).otherwise(
        add_seconds(F.col("utc_time"), DAY)
    )
    weeks = F.array(
        week_of(F.col("utc_time")), week_of(add_seconds(F.col("utc_time"), DAY))
    )
    weekly_samples = materialize(samples).withColumn(
        WEEK_COLUMN, F.explode(F.array_distinct(weeks))
    )
    # Sorting is fastest when the leading column has high cardinality.
    day_window = Window.partitionBy("day_hash", TASK_COLUMN, *SERIES_KEY, "day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    # On ties, sort the previous day's copy first so a sample exactly 24 hours old is included.
    reverse_window = preceding_window.orderBy(F.desc("moment"), "is_today")
    partial_stats = (
        union_and_partition_by_week(
            [weekly_samples], SERIES_KEY, samples.drop(*SERIES_KEY).columns
        )
        .withColumn("is_today", F.explode(F.lit([True, False])))
        .withColumn("moment", aligned_time)
        .withColumn("day", F.col("moment").cast("date"))
        .filter(week_of(F.col("day")).eqNullSafe(F.col(WEEK_COLUMN)))
        .withColumn("day_hash", F.xxhash64(*SERIES_KEY, "day"))
        .withColumn(
            "early", _running_moments(F.when(~is_today, reading), reverse_window)
        )
        .filter(is_today)
        .withColumn(
            "late", _running_moments(reading, preceding_window.orderBy("moment"))
        )
    )
    previous_day = F.col("early")
    current_day = F.col("late")
    count = previous_day.n + current_day.n
    delta = current_day.mean - previous_day.mean
    current_weight = F.try_divide(current_day.n, count)
    sum_squares = (
        previous_day.squares
        + current_day.squares
        + delta * current_weight * previous_day.n * delta
    )
    return partial_stats.select(
        *samples.columns,
        count.alias("history_samples"),
        (previous_day.mean + delta * current_weight).alias("history_mean"),
        F.sqrt(F.try_divide(sum_squares, count - 1)).alias("history_sd"),
    )


def find_spikes(
    samples: DataFrame,
    min_score: float = 5.000001,
    min_history: int = 12,
    min_sd: float = 1e-4,
) -> DataFrame:
    """Find samples whose absolute z-score against the preceding 24 hours exceeds ``min_score``."""
    z_score = F.try_divide(F.col("reading") - F.col("history_mean"), "history_sd")
    return (
        with_rolling_stats(samples)
        .filter(
            (F.col("history_samples") >= min_history) & (F.col("history_sd") > min_sd)
        )
        .select(
            *SERIES_KEY,
            "utc_time",
            "reading",
            "history_mean",
            "history_sd",
            z_score.alias("score"),
        )
        .filter(F.abs("score") > min_score)
    )
