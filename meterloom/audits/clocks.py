"""Audits for daylight saving time (DST) transitions and clock offsets against the live feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAY,
    MINUTE,
    add_seconds,
    epoch_seconds,
    utc_offset,
)
from meterloom.model import FILE_DEVICE_KEY, FILE_SERIES_KEY, SERIES_KEY
from meterloom.operators.cleaning import complete_rows
from meterloom.operators.ordering import with_previous
from meterloom.operators.samples import filter_usable_text_rows
from meterloom.operators.skew import prepare_for_skew_join
from meterloom.operators.timestamps import with_corrected_time, with_wall_time
from meterloom.operators.weeks import TASK_COLUMN, union_and_partition_by_week
from meterloom.options import DEFAULTS, Options
from meterloom.sinks.upsert import WEEK_COLUMN, week_of
from meterloom.workspace import materialize

_ROWS_PER_BUCKET = 1 << 20


def measure_clock_changes(rows: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Count complete rows that fall in a skipped or repeated DST hour, per file and device."""
    parsed = with_wall_time(complete_rows(rows, options.null_tokens))
    return (
        with_corrected_time(parsed, options.clock)
        .filter(F.col("clock_status") != "ok")
        .groupBy(
            *FILE_DEVICE_KEY,
            F.col("wall_time").cast("date").alias("change_date"),
            F.col("clock_status").alias("effect"),
        )
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct("wall_time").alias("wall_times"),
            F.count_distinct("point_name").alias("points"),
        )
    )


def resolve_ambiguous_times(rows: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Resolve UTC timestamps for usable rows in the DST fall-back hour using file row order.

    A series' rows belong to the first occurrence of the hour until its wall time first fails to
    increase. That row and all later ones belong to the second occurrence.
    """
    hour_key = [*FILE_SERIES_KEY, "date"]
    wall_time = F.col("wall_time")
    ambiguous = materialize(
        with_corrected_time(filter_usable_text_rows(rows, options), options.clock)
        .filter(F.col("clock_status") == "ambiguous")
        .select(
            *FILE_SERIES_KEY,
            wall_time.cast("date").alias("date"),
            "row_no",
            wall_time,
            "reading",
        )
    )
    bucket = F.floor(F.col("row_no") / _ROWS_PER_BUCKET)
    transitions = (
        with_previous(ambiguous.drop("reading"), hour_key, "row_no", bucket)
        .filter(wall_time <= F.col("previous_wall_time"))
        .groupBy(*hour_key)
        .agg(F.min("row_no").alias("switch_row"))
    )
    is_second_occurrence = F.col("row_no") >= F.col("switch_row")
    offset_lookup_time = epoch_seconds(wall_time) + F.when(
        is_second_occurrence, DAY
    ).otherwise(-DAY)
    offset = utc_offset(offset_lookup_time, options.clock.zone)
    return ambiguous.join(prepare_for_skew_join(transitions), hour_key, "left").select(
        "file_id",
        "row_no",
        F.when(is_second_occurrence, 2).otherwise(1).alias("hour_pass"),
        add_seconds(wall_time, options.clock.shift_minutes * MINUTE - offset).alias(
            "utc_time"
        ),
        "reading",
    )


def estimate_clock_shifts(
    file_samples: DataFrame,
    feed_samples: DataFrame,
    step_minutes: int = 15,
    max_steps: int = 4,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find the time shift that best aligns readings with the feed, per file and device.

    Samples can match only if they are a whole number of steps apart. Such timestamps are bucketed
    into frames as wide as the search range, so each file sample is replicated twice rather than
    once per shift, and is compared with at most one feed sample per step of a frame. Replication
    happens after the single shuffle, unless the two frames fall in different weeks.
    """
    step_seconds = step_minutes * MINUTE
    frame_steps = 2 * max_steps

    def get_frame_start(time: Column) -> Column:
        return add_seconds(
            time,
            -step_seconds
            * F.pmod(F.floor(epoch_seconds(time) / step_seconds), frame_steps),
        )

    time = F.col("utc_time")
    max_shift = max_steps * step_seconds
    frames = [
        get_frame_start(add_seconds(time, -max_shift)),
        get_frame_start(add_seconds(time, max_shift)),
    ]
    value_cols = ["utc_time", "reading"]
    in_feed = F.col("in_feed")
    feed = materialize(feed_samples.select(*SERIES_KEY, *value_cols)).withColumns(
        {WEEK_COLUMN: week_of(get_frame_start(time)), "in_feed": F.lit(True)}
    )
    files = materialize(file_samples.select(*FILE_SERIES_KEY, *value_cols)).withColumns(
        {
            WEEK_COLUMN: F.explode(F.array_distinct(F.array(*map(week_of, frames)))),
            "in_feed": F.lit(False),
        }
    )
    sample_frames = F.when(in_feed, F.array(get_frame_start(time))).otherwise(
        F.array(*frames)
    )
    feed_sample = F.when(
        in_feed, F.struct(time.alias("feed_time"), F.col("reading").alias("expected"))
    )
    # Lead with a hash because sorting is fastest when the first column has high cardinality.
    frame_window = Window.partitionBy(
        F.xxhash64(*SERIES_KEY, "frame"), "frame", TASK_COLUMN, *SERIES_KEY
    )
    shift = (F.col("feed_time") - time).cast("interval minute").cast("int")
    difference = F.abs(F.col("reading") - F.col("expected"))
    is_match = difference <= tolerance + tolerance * F.abs("expected")
    match_counts = (
        union_and_partition_by_week([files, feed], SERIES_KEY, value_cols)
        .withColumn("frame", F.explode(sample_frames))
        .filter(week_of(F.col("frame")) == F.col(WEEK_COLUMN))
        .withColumn("partners", F.collect_list(feed_sample).over(frame_window))
        .filter(~in_feed)
        .select(*FILE_DEVICE_KEY, *value_cols, F.inline("partners"))
        .filter(F.abs(shift) <= max_steps * step_minutes)
        .groupBy(*FILE_DEVICE_KEY, shift.alias("shift_minutes"))
        .agg(F.count("*").alias("pairs"), F.count_if(is_match).alias("agreeing"))
        .filter(F.col("agreeing") > 0)
    )
    sort_key = F.struct(-F.col("agreeing"), F.abs("shift_minutes"), "shift_minutes")
    best_shift = F.min_by(F.struct("shift_minutes", "pairs", "agreeing"), sort_key)
    return (
        match_counts.groupBy(*FILE_DEVICE_KEY)
        .agg(best_shift.alias("best"))
        .select(*FILE_DEVICE_KEY, "best.*")
    )
