"""Tests for streaming jobs with late data, duplicate deliveries, restarts and batch replays."""

import math
import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from meterloom.plans.run import RECORDS_FOLDER, STATUS, build_export_inventory
from meterloom.sinks.store import Store
from meterloom.sinks.upsert import WEEK_COLUMN
from meterloom.sources.tables import SCHEMAS
from meterloom.streaming import cleaning, inbox, per_series, rollups, sessions
from meterloom.streaming.runner import PROGRESS_FOLDER, read_stream
from tests.builders import build_csv, write_files, table, build_corrupt_workbooks
from tests.comparison import assert_rows

MIDNIGHT = datetime(2024, 6, 2, 23, 45)
WEEKS = 60 * 24 * 30


def utc(minutes: float) -> datetime:
    return datetime(2024, 6, 3, 7) + timedelta(minutes=minutes)


def row(reading_id: int, minutes: float, reading=1.0, point="kW", delay=1.0) -> tuple:
    wall_time = MIDNIGHT + timedelta(minutes=minutes)
    return reading_id, "B", "m", wall_time, point, reading, utc(minutes + delay)


def remove_last_checkpoint_commit(store_dir: Path) -> None:
    """Simulate a crash after a batch writes its output but before it commits to the checkpoint."""
    commits_dir = store_dir / PROGRESS_FOLDER / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.fixture
def play(spark, tmp_path):
    """Return a helper that runs a job once per batch, replaying the previous batch on restart."""

    def run_batches(start_query, *batches: list[tuple]) -> Store:
        store = Store(spark, tmp_path / "store")
        landing_dir = str(tmp_path / "landed")
        for rows in batches:
            table(spark, SCHEMAS["meter_feed"], rows).write.mode("append").parquet(
                landing_dir
            )
            query = start_query(
                read_stream(spark, landing_dir, SCHEMAS["meter_feed"]),
                store,
                every="0 seconds",
            )
            query.processAllAvailable()
            query.stop()
            remove_last_checkpoint_commit(tmp_path / "store")
        return store

    return run_batches


def test_cleaning_deduplicates_by_reading_id_regardless_of_lateness(play):
    ambiguous_row = (4, "B", "m", datetime(2024, 11, 3, 1, 30), "kW", 1.0, utc(0))
    first_batch = [row(1, 0), row(1, 0), row(2, 0, math.nan), ambiguous_row]
    store = play(
        cleaning.start_cleaning,
        first_batch,
        [row(9, WEEKS, point="KW")],
        [*first_batch, row(3, 0, 2.0)],
    )
    assert_rows(
        store.read(cleaning.CLEAN).select("reading_id", "utc_time", "reading", "units"),
        [
            (1, utc(0), 1.0, "kilowatts"),
            (3, utc(0), 2.0, "kilowatts"),
            (9, utc(WEEKS), 1.0, None),
        ],
    )
    quarantined_df = store.read(cleaning.QUARANTINE).select("reading_id", "reason")
    assert_rows(quarantined_df, [(2, "MISSING_VALUE"), (4, "AMBIGUOUS_TIME")])


def test_late_point_updates_existing_wide_row(play):
    store = play(
        rollups.start_wide_rows,
        [row(1, 0, 1.0), row(2, WEEKS, 7.0), row(3, 15, point="KW")],
        [row(1, 0, 1.0), row(4, 0, 4.0), row(5, 0, 0.9, "PF")],
    )
    assert_rows(
        store.read(rollups.wide_table()).select(
            "utc_time", "kw", "kwh", "pf", "source_rows"
        ),
        [(utc(0), 2.0, None, 0.9, 4), (utc(WEEKS), 7.0, None, None, 1)],
    )


def test_lateness_is_evaluated_per_row_not_per_batch(play):
    minutes_per_day = 24 * 60
    store = play(
        rollups.start_hourly_statistics,
        [row(1, 0, 2.0), row(2, 60, 9.0, delay=minutes_per_day + 0.01), row(3, WEEKS)],
        [
            row(4, 59.9, 4.0, delay=minutes_per_day),
            row(5, 30, 99.0, delay=2 * minutes_per_day),
        ],
    )
    assert_rows(
        store.read(rollups.HOURLY).drop(
            "building", "device", "point_name", "sum_reading", WEEK_COLUMN
        ),
        [
            (utc(0), 2, 1, 3.0, 2.0, 4.0),
            (utc(60), 0, 1, None, None, None),
            (utc(WEEKS), 1, 0, 1.0, 1.0, 1.0),
        ],
    )
    assert_rows(store.read(rollups.LATE_ROWS).select("reading_id"), [(2,), (5,)])


def test_unknown_point_alerts_once(play):
    store = play(
        per_series.start_unknown_point_alerts,
        [row(1, 10, None, "KW"), row(2, 10)],
        [row(3, 0, point="KW"), row(4, 20, point="kW ")],
    )
    assert_rows(
        store.read(per_series.ALERTS),
        [("B", "m", "KW", utc(11)), ("B", "m", "kW ", utc(21))],
    )
    assert_rows(
        store.read(per_series.UNKNOWN_SERIES),
        [("B", "m", "KW", utc(1), utc(11), 2), ("B", "m", "kW ", utc(21), utc(21), 1)],
    )


def test_older_row_never_overwrites_current_value(play):
    store = play(
        per_series.start_current_values,
        [row(2, 30, 2.0)],
        [row(9, 15, 9.0), row(3, 30, 3.0), row(1, 30)],
    )
    assert_rows(
        store.read(per_series.CURRENT_VALUES),
        [("B", "m", "kW", utc(30), 3, 3.0, utc(31))],
    )


def test_late_row_merges_two_sessions(play):
    store = play(
        sessions.start_sessions,
        [row(1, 0), row(2, 120), row(3, 300), row(4, 360.01)],
        [row(5, 60), row(6, 290), row(1, 0)],
    )
    assert_rows(
        sessions.read_sessions(store).drop("building", "device"),
        [(utc(0), utc(120), 4), (utc(290), utc(300), 2), (utc(360.01), utc(360.01), 1)],
    )


def test_batch_prunes_other_week_partitions_and_sessions_span_weeks(play, tmp_path):
    week_start = -7 * 60
    play(sessions.start_sessions, [row(1, -WEEKS), row(2, week_start - 30)])
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("store/sessions/**/*.parquet")
    }
    # Temporarily corrupt the existing week partitions so the next batch fails if it reads them.
    write_files(tmp_path, dict.fromkeys(original_files, b"no table"))
    store = play(sessions.start_sessions, [row(3, week_start + 30)])
    write_files(tmp_path, original_files)
    assert len(original_files) == 2
    assert_rows(
        sessions.read_sessions(store).drop("building", "device"),
        [
            (utc(-WEEKS), utc(-WEEKS), 1),
            (utc(week_start - 30), utc(week_start + 30), 2),
        ],
    )


def test_exports_use_latest_upload_regardless_of_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    notifications_dir = str(tmp_path / "notices")

    def upload_and_export(files: dict[str, tuple[int, str]]) -> None:
        for name, (age_seconds, devices) in files.items():
            write_files(
                input_dir,
                {
                    name: build_csv(
                        *[f"B,{device},2025-01-15,kW,1" for device in devices]
                    )
                },
            )
            os.utime(input_dir / name, (10**9 - age_seconds, 10**9 - age_seconds))
        inbox.publish_upload_notifications(spark, input_dir, notifications_dir)
        notifications_df = read_stream(
            spark, notifications_dir, inbox.NOTIFICATION_SCHEMA
        )
        query = inbox.start_exports(
            notifications_df, input_dir, output_dir, every="0 seconds"
        )
        query.processAllAvailable()
        query.stop()
        remove_last_checkpoint_commit(output_dir / RECORDS_FOLDER)

    write_files(input_dir, build_corrupt_workbooks())
    upload_and_export({"m.csv": (5, "abc"), "empty.csv": (0, "")})
    upload_and_export({"old.csv": (9, "ad"), "_new.csv": (1, "b"), "n.csv": (5, "bc")})

    assert_rows(
        build_export_inventory(spark, output_dir).select("device", "file_name"),
        [("a", "m.csv"), ("b", "_new.csv"), ("c", "n.csv"), ("d", "old.csv")],
    )
    status_df = (
        Store(spark, output_dir / RECORDS_FOLDER).read(STATUS).select("file_name", "ok")
    )
    invalid_files = {"empty.csv", *build_corrupt_workbooks()}
    assert_rows(
        status_df,
        [(path.name, path.name not in invalid_files) for path in input_dir.iterdir()],
    )
