"""Change point detection for persistent shifts in the scale, sign or level of a series.

A cheap first pass finds candidate hours at which the daily mean shifts abruptly. Each candidate is
then validated by comparing the weeks before and after it, matched by hour of day and day type. A
real change shifts all those hours by the same offset or factor, and by much more than the series'
day-to-day noise. Weather, weekends and transient faults do not. Windows over a series process one
row per hour regardless of sampling rate. The hourly rows are shuffled once, and are replicated for
nearby candidates only within the task that validates them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    HOUR,
    PACIFIC,
    Clock,
    epoch_seconds,
    from_epoch_seconds,
    is_weekend,
)
from meterloom.model import SERIES_KEY
from meterloom.operators.bundles import pack_rows, estimate_partition_count, unpack_rows
from meterloom.operators.skew import broadcast_if_small
from meterloom.workspace import materialize, scratch_folder

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
# Minimum number of hours on each side needed to distinguish a change from a spike.
_MIN_HOURS = 4
# A series is treated as a counter if it is non-decreasing in at least this fraction of its hours.
_COUNTER_SHARE = 0.9
# On each side, at least this fraction of the hours must be closer to that side's level.
_MIN_CONSISTENT_FRACTION = 0.8
# How far a weekend may lower a series and weather may shift it, relative to the sum of both levels.
_WEEKEND_CONTRAST = 0.22
_WEATHER_CONTRAST = 0.15
# Multiplier on the deviation threshold for steps that weather could cause or that few hours support.
_UNCERTAINTY_FACTOR = 4
# Partition sizing weight of an hourly row, which is replicated for every candidate within a week.
_ROWS_PER_HOUR = 10


def detect_change_points(
    timed_rows: DataFrame,
    min_change: float = 0.05,
    min_deviations: float = 3,
    clock: Clock = PACIFIC,
) -> DataFrame:
    """Return one row per abrupt, persistent change, with its first reading's time as ``change_time``.

    The level must shift by at least the fraction ``min_change`` and by ``min_deviations`` times the
    series' noise. ``kind`` is ``scale`` if the hourly deltas grew or shrank by the same ``factor``,
    ``sign`` if the sign flipped, ``counter_reset`` if a counter decreased, ``dead`` or ``revived``
    if the level is zero on one side, and ``level`` otherwise. A change with less than a day of data
    on one side is ``provisional``, as it cannot yet be distinguished from a transient fault.
    """
    reading, jump = F.col("reading"), F.col("jump")
    hour = F.floor(epoch_seconds(F.col("utc_time")) / HOUR).alias("hour")
    readings = timed_rows.select(*SERIES_KEY, "utc_time", hour, reading)
    trimmed_mean = (F.sum(reading) - F.min(reading) - F.max(reading)) / (
        F.count("*") - 2
    )
    hourly_mean = F.when(F.count("*") > 2, trimmed_mean).otherwise(F.avg(reading))
    with_week = readings.drop("utc_time").withColumn(
        "week", F.floor(_day_index(F.col("hour")) / _DAYS_PER_WEEK)
    )
    with scratch_folder(readings.sparkSession) as scratch:
        by_week = _repartition_by_size(
            with_week, [*SERIES_KEY, "week"], readings.count()
        )
        levels = by_week.groupBy(*SERIES_KEY, "week", "hour").agg(
            hourly_mean.alias("level")
        )
        hourly_levels = materialize(levels.drop("week"), scratch)
        by_series = _repartition_by_size(
            hourly_levels, SERIES_KEY, hourly_levels.count() * _ROWS_PER_HOUR
        )
        candidate_stats = _compare_adjacent_weeks(
            _find_candidate_jumps(by_series, min_change), clock
        )
        confirmed = materialize(
            _confirm_change_points(candidate_stats, min_change, min_deviations).hint(
                "rebalance"
            )
        )
    jump_hours = F.explode(F.array(jump.old_hour, jump.hour, jump.new_hour))
    return (
        readings.join(
            broadcast_if_small(confirmed.withColumn("hour", jump_hours)),
            [*SERIES_KEY, "hour"],
        )
        .filter(F.abs(reading - jump.new_level) < F.abs(reading - jump.old_level))
        .groupBy(*confirmed.columns)
        .agg(F.min("utc_time").alias("change_time"))
        .select(
            *SERIES_KEY,
            "change_time",
            "kind",
            F.col("before").alias("level_before"),
            F.col("after").alias("level_after"),
            "factor",
            "deviations",
            "provisional",
        )
    )


def _repartition_by_size(
    df: DataFrame, keys: list[str], weighted_row_count: int
) -> DataFrame:
    """Repartition by ``keys``, with the partition count sized for ``weighted_row_count`` rows."""
    value_columns = [name for name in df.columns if name not in keys]
    num_partitions = estimate_partition_count(df.sparkSession, weighted_row_count)
    return unpack_rows(
        pack_rows(df, value_columns).repartition(num_partitions, *keys), value_columns
    )


def _day_index(hour: Column) -> Column:
    return F.floor(hour / _HOURS_PER_DAY)


def _relative_difference(old: Column, new: Column) -> Column:
    """Divide the difference by the sum of magnitudes; scale-invariant and defined across zero."""
    return F.zeroifnull(F.try_divide(new - old, F.abs(new) + F.abs(old)))


def _find_candidate_jumps(hourly_levels: DataFrame, min_change: float) -> DataFrame:
    """Add a ``jump`` struct where the hourly level and daily mean both shift, at most twice a day."""
    level, jump = F.col("level"), F.col("jump")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    prev_day_mean = F.avg(level).over(series_window.rowsBetween(-_HOURS_PER_DAY, -1))
    next_day_mean = F.avg(level).over(series_window.rowsBetween(1, _HOURS_PER_DAY))
    jump_struct = F.struct(
        F.lag("hour").over(series_window).alias("old_hour"),
        F.lag(level).over(series_window).alias("old_level"),
        "hour",
        F.lead("hour").over(series_window).alias("new_hour"),
        F.lead(level).over(series_window).alias("new_level"),
        _relative_difference(prev_day_mean, next_day_mean).alias("daily_step"),
    )
    jump_size = _relative_difference(jump.old_level, jump.new_level)
    daily_step = jump.daily_step
    is_step = (F.abs(daily_step) >= min_change / 4) & (
        F.try_divide(jump_size, daily_step) > 0.4
    )
    strength = F.struct(
        F.least(F.abs(jump_size), F.abs(daily_step)) * F.abs(daily_step), "hour"
    )
    peak_window = series_window.rangeBetween(-_HOURS_PER_DAY // 2, _HOURS_PER_DAY // 2)
    return (
        hourly_levels.withColumn("jump", jump_struct)
        .withColumn("strength", F.when(is_step, strength))
        .withColumn(
            "jump",
            F.when(F.col("strength") == F.max("strength").over(peak_window), jump),
        )
        .drop("strength")
    )


def _compare_adjacent_weeks(hourly_levels: DataFrame, clock: Clock) -> DataFrame:
    """Compute before/after statistics, matched by hour of day, for each persistent jump."""
    level = F.col("level")
    offset = F.col("hour") - F.col("jump_hour")
    weekend = F.col("weekend")
    two_week_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day")
        .rangeBetween(-_DAYS_PER_WEEK, _DAYS_PER_WEEK)
    )
    # A numeric surrogate key for the series and jump is far cheaper to sort by than the name columns.
    jump_keys = ["jump_id", *SERIES_KEY]
    hour_keys = ["hour_id", *SERIES_KEY]
    ordered_jump_window = Window.partitionBy(*jump_keys).orderBy("hour")
    candidate = F.when(
        F.isnotnull("jump"),
        F.struct(F.col("row_id").alias("jump_id"), F.col("hour").alias("jump_hour")),
    )

    def before_after_medians(*keys: str | Column) -> Column:
        window = Window.partitionBy(*keys)
        before, after = (
            F.median(F.when(side, level)).over(window)
            for side in _before_after_conditions(offset)
        )
        medians = F.struct(before.alias("before"), after.alias("after"))
        return F.when(before.isNotNull() & after.isNotNull(), medians)

    same_hour_window = Window.partitionBy(*hour_keys, offset > 0).orderBy("hour")
    prev_day_level = F.col("yesterday")
    before = F.col("usual.before")
    after = F.col("usual.after")
    same_side_median = F.when(offset < 0, before).otherwise(after)
    other_side_median = F.when(offset < 0, after).otherwise(before)
    is_consistent = (
        F.abs(level - same_side_median) < F.abs(level - other_side_median)
    ).cast("int")
    jump_window = Window.partitionBy(*jump_keys)
    has_matching_day_types = F.count("alike").over(jump_window) >= 3 * _MIN_HOURS
    consistency = F.least(
        *[
            F.avg(F.when(side, is_consistent)).over(jump_window)
            for side in _before_after_conditions(offset)
        ]
    )
    shorter_side_hours = F.least(
        *[
            F.count_if(side).over(jump_window)
            for side in _before_after_conditions(offset)
        ]
    )
    delta_before, delta_after = (
        F.median(F.when(side, F.abs("movement")))
        for side in _before_after_conditions(offset)
    )

    weekend_share_before, weekend_share_after = (
        F.avg(F.when(side, weekend.cast("int")))
        for side in _before_after_conditions(offset)
    )

    def signal_to_noise(diff_fn: Callable[[Column, Column], Column]) -> Column:
        quartiles = F.percentile(
            F.when(same_side_median.isNotNull(), diff_fn(before, after)),
            [0.25, 0.5, 0.75],
        )
        noise = F.median(
            F.when(prev_day_level.isNotNull(), F.abs(diff_fn(prev_day_level, level)))
        )
        return F.abs(quartiles[1]) / F.greatest(
            quartiles[2] - quartiles[0], noise, F.lit(1e-12)
        )

    return (
        hourly_levels.withColumns(
            {
                "day": _day_index(F.col("hour")),
                "row_id": F.monotonically_increasing_id(),
            }
        )
        .withColumn(
            "weekend", is_weekend(from_epoch_seconds(F.col("hour") * HOUR), clock.zone)
        )
        .withColumn("proposals", F.collect_list(candidate).over(two_week_window))
        .select(*SERIES_KEY, "hour", level, weekend, "jump", F.inline("proposals"))
        .withColumn(
            "jump", F.lag(F.when(offset == 0, F.col("jump"))).over(ordered_jump_window)
        )
        .filter(offset != 0)
        .withColumn(
            "hour_id",
            F.col("jump_id") * _HOURS_PER_DAY + F.pmod("hour", _HOURS_PER_DAY),
        )
        .withColumn("movement", level - F.lag(level).over(ordered_jump_window))
        .withColumn("yesterday", F.lag(level).over(same_hour_window))
        .withColumns(
            {
                "alike": before_after_medians(*hour_keys, weekend),
                "any": before_after_medians(*hour_keys),
            }
        )
        .withColumn("like_days", has_matching_day_types)
        .withColumn(
            "usual", F.when(F.col("like_days"), F.col("alike")).otherwise(F.col("any"))
        )
        .withColumns({"loyalty": consistency, "shorter_side": shorter_side_hours})
        .filter(
            (F.col("loyalty") >= _MIN_CONSISTENT_FRACTION)
            & (F.col("shorter_side") >= _MIN_HOURS)
        )
        .groupBy(*jump_keys, "like_days", "loyalty", "shorter_side")
        .agg(
            # The jump struct is non-null only in the first hour after the jump.
            F.max("jump").alias("jump"),
            F.median(before).alias("before"),
            F.median(after).alias("after"),
            F.median(F.try_divide(after, before)).alias("factor"),
            F.greatest(
                signal_to_noise(_relative_difference),
                signal_to_noise(lambda old, new: new - old),
            ).alias("deviations"),
            (weekend_share_after - weekend_share_before).alias("more_weekend"),
            F.try_divide(delta_after, delta_before).alias("movement_factor"),
            (F.avg((F.col("movement") >= 0).cast("int")) >= _COUNTER_SHARE).alias(
                "is_counter"
            ),
        )
    )


def _before_after_conditions(offset: Column) -> tuple[Column, Column]:
    return offset < 0, offset > 0


def _confirm_change_points(
    candidate_stats: DataFrame, min_change: float, min_deviations: float
) -> DataFrame:
    """Keep the jumps that explain a significant step between the weeks, and classify their ``kind``."""
    before, after, factor, jump = map(F.col, ("before", "after", "factor", "jump"))
    step = _relative_difference(before, after)
    jump_size = _relative_difference(jump.old_level, jump.new_level)
    may_be_weekend_effect = ~F.col("like_days") & (F.col("more_weekend") * step < 0)
    min_step = F.when(may_be_weekend_effect, _WEEKEND_CONTRAST).otherwise(
        min_change / 2
    )
    threshold_multiplier = F.when(
        F.col("provisional") | (F.abs(step) < _WEATHER_CONTRAST), _UNCERTAINTY_FACTOR
    ).otherwise(1)
    is_significant = (F.abs(step) >= min_step) & (
        F.col("deviations") >= threshold_multiplier * min_deviations
    )
    jump_fraction = F.try_divide(jump.new_level - jump.old_level, after - before)
    is_abrupt = (F.try_divide(jump_size, step) > 0.5) & (jump_fraction > 0.2)
    # A counter keeps accumulating during an outage, so a higher value afterwards is not a change.
    is_counter_gap = F.col("is_counter") & (
        jump.new_hour - jump.old_hour > _HOURS_PER_DAY
    )
    log_factor = F.log(F.abs(factor))
    log_delta_factor = F.log("movement_factor")
    kind = (
        F.when(after == 0, "dead")
        .when(before == 0, "revived")
        .when(F.abs(factor + 1) < 0.25, "sign")
        .when(F.abs(log_delta_factor - log_factor) < F.abs(log_delta_factor), "scale")
        .when(F.col("is_counter") & (step < 0), "counter_reset")
        .when(~is_counter_gap, "level")
    )
    # A routine jump near a real change shares its comparison weeks and would be a weaker duplicate.
    direction_window = Window.partitionBy(*SERIES_KEY, step > 0).orderBy(jump.hour)
    rank_key = F.struct("loyalty", F.abs(jump_size))
    return (
        candidate_stats.withColumns(
            {"kind": kind, "provisional": F.col("shorter_side") < _HOURS_PER_DAY}
        )
        .filter(is_significant & is_abrupt & F.isnotnull("kind"))
        .withColumn(
            "best",
            F.max(rank_key).over(
                direction_window.rangeBetween(-2 * _HOURS_PER_DAY, 2 * _HOURS_PER_DAY)
            ),
        )
        .filter(rank_key == F.col("best"))
        .drop("best")
    )
