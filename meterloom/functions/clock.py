"""Timestamp arithmetic that is independent of the session time zone.

Wall-clock times and UTC instants are both ``TIMESTAMP_NTZ``. ``date_trunc``, ``date_format`` and
``timestampdiff`` convert such values through the session time zone, which shifts any that fall in
its DST gap, so these functions use intervals and epoch seconds instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_YEAR_ONE_TO_EPOCH = 719_162 * DAY

# ISO 8601 formats. Spark's cast alone would trim, accept short fields and drop a zone suffix.
_ISO_EXTENDED_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?)?\z"
)
_ISO_COMPACT_PATTERN = r"\A(?!0000)\d{8}(?:T\d{6})?\z"
_ISO_COMPACT_FIELDS_PATTERN = r"(....)(..)(..)T(..)(..)(..)"
_ISO_ZONED_PATTERN = r"\A([\d-]++[T ][\d:.]++)(?:Z|[+-]\d\d(?::?\d\d)?)\z"


@dataclass(frozen=True)
class Clock:
    """The meters' time zone and the number of minutes by which their timestamps are early."""

    zone: str = "America/Los_Angeles"
    shift_minutes: int = 15


PACIFIC = Clock()


def parse_wall_time(text: Column) -> Column:
    """Parse a naive ISO 8601 date or timestamp, truncated to microseconds; null if invalid."""
    expanded = F.regexp_replace(
        F.rpad(text, 15, "T000000"), _ISO_COMPACT_FIELDS_PATTERN, "$1-$2-$3 $4:$5:$6"
    )
    return (
        F.when(text.rlike(_ISO_EXTENDED_PATTERN), text)
        .when(text.rlike(_ISO_COMPACT_PATTERN), expanded)
        .try_cast("timestamp_ntz")
    )


def has_utc_offset(text: Column) -> Column:
    """Check whether a string is a valid timestamp followed by ``Z`` or a UTC offset."""
    return parse_wall_time(F.regexp_extract(text, _ISO_ZONED_PATTERN, 1)).isNotNull()


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch. Counting from year 1 makes the cast round down."""
    return (timestamp - F.expr(_YEAR_ONE)).cast("long") - _YEAR_ONE_TO_EPOCH


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return add_seconds(F.expr(_EPOCH), seconds)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp + F.lit(seconds).cast("interval second")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def floor_time(timestamp: Column, step: int) -> Column:
    """Floor a timestamp to a multiple of ``step`` seconds. Rows with a null timestamp are dropped."""
    return F.window(timestamp, f"{step} seconds").start


def utc_offset(seconds: Column, zone: Column | str) -> Column:
    """Return the UTC offset of ``zone``, in seconds, at an instant given in epoch seconds.

    ``from_utc_timestamp`` resolves a constant zone once per task, whereas ``convert_timezone``
    does so for every row and is over ten times slower.
    """
    return (
        F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))
        - seconds
    )


def local_time(utc_time: Column, zone: Column | str) -> Column:
    """Convert a UTC timestamp to wall-clock time in ``zone``."""
    return add_seconds(utc_time, utc_offset(epoch_seconds(utc_time), zone))


def local_date(utc_time: Column, zone: Column | str) -> Column:
    """Convert a UTC timestamp to the local date in ``zone``."""
    return local_time(utc_time, zone).cast("date")


def is_weekend(utc_time: Column, zone: Column | str) -> Column:
    """Check whether a UTC timestamp falls on a Saturday or Sunday in ``zone``."""
    return F.weekday(local_date(utc_time, zone)).isin(5, 6)


def hours_in_day(date: Column, zone: Column | str) -> Column:
    """Return the number of hours in a local date: 24, except at clock changes such as DST."""

    def midnight_epoch_seconds(epoch_days: Column) -> Column:
        return F.unix_seconds(
            F.to_utc_timestamp(F.timestamp_seconds(epoch_days * DAY), zone)
        )

    epoch_days = F.unix_date(date).cast("long")
    return F.ceil(
        (midnight_epoch_seconds(epoch_days + 1) - midnight_epoch_seconds(epoch_days))
        / HOUR
    ).cast("int")


def time_label(utc_time: Column, zone: Column | str) -> Column:
    """Format a UTC timestamp as local time for export: ``2024-06-01 00:15:00-07:00``.

    Fractional seconds are padded to six digits, or omitted if zero.
    """
    offset = utc_offset(epoch_seconds(utc_time), zone)
    local_text = add_seconds(utc_time, offset).cast("string")
    offset_text = from_epoch_seconds(F.abs(offset)).cast("string")
    return F.concat(
        F.rpad(local_text, F.when(F.length(local_text) > 19, 26).otherwise(19), "0"),
        F.when(offset < 0, "-").otherwise("+"),
        F.substring(offset_text, 12, F.when(offset % MINUTE == 0, 5).otherwise(8)),
    )


def parse_time_label(label: Column) -> Column:
    """Parse a string produced by ``time_label`` into a UTC timestamp."""
    micros = F.unix_micros(label.try_cast("timestamp_ltz"))
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros
