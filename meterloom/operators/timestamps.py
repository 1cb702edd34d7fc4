"""Parse timestamp strings as meter wall times and convert them to corrected UTC timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAY,
    MINUTE,
    PACIFIC,
    Clock,
    add_seconds,
    epoch_seconds,
    has_utc_offset,
    parse_wall_time,
    utc_offset,
)
from meterloom.operators.columns import with_computed

# Match only Area/Location IDs. Java also accepts offsets, abbreviations and SystemV names.
_ZONE_ID_PATTERN = r"\A(?!SystemV/)[A-Za-z]+/"


def with_wall_time(df: DataFrame) -> DataFrame:
    """Add ``wall_time``, parsed from ``time_text``, unless the column already exists."""
    if "wall_time" in df.columns:
        return df
    return with_computed(df, "wall_time", parse_wall_time(F.col("time_text")))


def time_text_status() -> Column:
    """Return the parse status: ``ok``, ``zoned`` or ``bad``. Apply ``with_wall_time`` first."""
    return (
        F.when(F.col("wall_time").isNotNull(), "ok")
        .when(has_utc_offset(F.col("time_text")), "zoned")
        .otherwise("bad")
    )


def with_corrected_time(
    df: DataFrame,
    clock: Clock = PACIFIC,
    wall_time: str = "wall_time",
    zone: Column | None = None,
) -> DataFrame:
    """Add ``utc_time``, the wall time converted to UTC plus the clock shift, and ``clock_status``.

    The status is ``nonexistent`` for a wall time in a DST gap and ``ambiguous`` for one in a DST
    overlap. Both get a null ``utc_time``, whereas Spark's built-in conversions would silently pick
    an offset. The shift is elapsed time, added after localizing. ``zone`` overrides the clock's
    time zone per row.
    """
    zone = clock.zone if zone is None else zone
    wall_seconds = F.col("_wall")
    before = F.col("_offset_before")
    after = F.col("_offset_after")
    with_offsets = df.withColumn("_wall", epoch_seconds(F.col(wall_time))).withColumns(
        {
            "_offset_before": utc_offset(wall_seconds - DAY, zone),
            "_offset_after": utc_offset(wall_seconds + DAY, zone),
        }
    )
    # Near a DST transition, an offset is valid if it is in effect at the resulting UTC instant.
    before_is_valid = utc_offset(wall_seconds - before, zone) == before
    after_is_valid = utc_offset(wall_seconds - after, zone) == after
    offset = F.when(before == after, before).when(
        before_is_valid != after_is_valid,
        F.when(before_is_valid, before).otherwise(after),
    )
    corrected = add_seconds(F.col(wall_time), clock.shift_minutes * MINUTE - offset)
    status = (
        F.when(F.col("utc_time").isNotNull(), "ok")
        .when(before < after, "nonexistent")
        .when(before > after, "ambiguous")
    )
    return (
        with_computed(with_offsets, "utc_time", corrected)
        .withColumn("clock_status", status)
        .drop("_wall", "_offset_before", "_offset_after")
    )


def localize_by_building(
    df: DataFrame, buildings: DataFrame, clock: Clock = PACIFIC
) -> DataFrame:
    """Correct each wall time using its building's time zone.

    Adds ``zone_used`` and the zone's ``offset_minutes`` at the corrected time. Buildings without
    a valid Area/Location ``zone_name`` fall back to the clock's time zone.
    """
    zone = F.col("zone_name")
    zone_exists = F.try_reflect(
        F.lit("java.time.ZoneId"), F.lit("of"), zone
    ).isNotNull()
    zones = buildings.filter(zone.rlike(_ZONE_ID_PATTERN) & zone_exists).select(
        "building", zone
    )
    with_zones = df.join(zones, "building", "left").withColumn(
        "zone_used", F.coalesce(zone, F.lit(clock.zone))
    )
    offset = utc_offset(epoch_seconds(F.col("utc_time")), F.col("zone_used"))
    return (
        with_corrected_time(with_zones, clock, zone=F.col("zone_used"))
        .withColumn("offset_minutes", (offset / MINUTE).cast("int"))
        .drop("zone_name")
    )
