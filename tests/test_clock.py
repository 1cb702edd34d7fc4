"""Tests for parsing, localizing, shifting and formatting timestamps."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from meterloom.functions import clock
from meterloom.functions.clock import PACIFIC, Clock
from meterloom.operators.timestamps import (
    time_text_status,
    with_corrected_time,
    with_wall_time,
)
from tests.builders import table
from tests.comparison import assert_rows, evaluate_column_function
from tests.plain_export import instants


def test_timestamp_strings_yield_formatted_time_or_error_status(spark):
    expected = {
        "2025-01-15T00:00:00": "2025-01-15 00:15:00-08:00",
        "2025-07-01 12:00": "2025-07-01 12:15:00-07:00",
        "2025-01-15": "2025-01-15 00:15:00-08:00",
        "20250115": "2025-01-15 00:15:00-08:00",
        "20250115T010203": "2025-01-15 01:17:03-08:00",
        "2025-01-15T00:00:00.250": "2025-01-15 00:15:00.250000-08:00",
        "2025-01-15T00:00:00.000000999": "2025-01-15 00:15:00-08:00",
        "2025-01-31T23:45:00": "2025-02-01 00:00:00-08:00",
        "2025-03-09T01:45:00": "2025-03-09 03:00:00-07:00",
        "2025-11-02T00:45:00": "2025-11-02 01:00:00-07:00",
        "2025-11-02T02:00:00": "2025-11-02 02:15:00-08:00",
        "1969-04-27T01:59:59.5": "1969-04-27 03:14:59.500000-07:00",
        "1800-01-01": "1800-01-01 00:15:00-07:52:58",
        "2025-11-02T01:00:00": "ambiguous",
        "2025-03-09T02:30:00": "nonexistent",
        "2025-01-15T00:00:00Z": "zoned",
        "2025-01-15T00:00-05": "zoned",
        "2025-02-30T00:00:00Z": "bad",
        "2025-01-15T23:59:60": "bad",
        "2025-01-15\n": "bad",
        "01/15/2025": "bad",
    }
    input_df = table(spark, "time_text string", zip(expected))
    label_col = clock.time_label(F.col("utc_time"), PACIFIC.zone)
    result_col = F.coalesce(label_col, "clock_status", time_text_status())
    assert_rows(
        with_corrected_time(with_wall_time(input_df)).select("time_text", result_col),
        expected.items(),
    )


@pytest.mark.parametrize(
    "zone",
    ["America/Los_Angeles", "Europe/Berlin", "Australia/Lord_Howe", "Pacific/Apia"],
)
def test_time_correction_matches_zoneinfo_over_full_year(spark, zone):
    def build_expected_row(wall_time: datetime) -> tuple:
        candidates = instants(wall_time, ZoneInfo(zone))
        if len(candidates) != 1:
            return wall_time, "ambiguous" if candidates else "nonexistent", None, None
        shifted = candidates[0] + timedelta(minutes=5)
        return (
            wall_time,
            "ok",
            str(shifted.astimezone(ZoneInfo(zone))),
            shifted.replace(tzinfo=None),
        )

    wall_times = [
        datetime(2011, 1, 2) + timedelta(minutes=15 * step) for step in range(365 * 96)
    ]
    corrected_df = with_corrected_time(
        table(spark, "wall_time timestamp_ntz", zip(wall_times)), Clock(zone, 5)
    )
    label_col = clock.time_label(F.col("utc_time"), zone)
    result_df = corrected_df.select(
        "wall_time", "clock_status", label_col, clock.parse_time_label(label_col)
    )
    assert_rows(result_df, map(build_expected_row, wall_times))


def test_floor_time_ignores_session_time_zone_and_handles_pre_epoch_times(spark):
    times = [
        datetime(2024, 3, 10, 2, 44, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    rounded = evaluate_column_function(
        spark, lambda time: clock.floor_time(time, 900), times, "timestamp_ntz"
    )
    assert rounded == [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 45)]


def test_hours_in_day_accounts_for_dst_transitions(spark):
    dates = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 11, 3)]
    hours = evaluate_column_function(
        spark, lambda day: clock.hours_in_day(day, PACIFIC.zone), dates, "date"
    )
    assert hours == [24, 23, 25]
