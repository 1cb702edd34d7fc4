"""Generate a small directory of synthetic test tables covering many edge cases."""

import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.sources.tables import SCHEMAS

SPRING = datetime(2024, 3, 8, 20)
AUTUMN = datetime(2024, 11, 2, 20)
MONTH_END = datetime(2024, 6, 29)
DEVICE_TIMES = {
    ("A", "B_m"): SPRING,
    ("A_B", "m"): SPRING,
    ("A", "007"): SPRING,
    ("../é ~*", 'x,"y"'): AUTUMN,
    ("../é ~*", "m "): AUTUMN,
    ("Z", "m"): MONTH_END,
}
POINTS = [
    "kW",
    "kWh",
    "Temperature",
    "PF",
    "Current_A",
    "Current_B",
    "Current_C",
    "WaterFlowTotal",
]
EDGE_CASE_POINTS = [
    "KW",
    " kW",
    "kWhh",
    "ｋＷ",
    "🔋",
    'say "hi", twice',
    "two\nlines",
    "timestamp",
    "a.b",
]
INTERVALS_IN_SECONDS = [900] * 14 + [1800, 1801, 3600, 3600.000001, 7200, 7201, 7, 0.25]
VALID_VALUES = [
    "1,234.5",
    "7,25",
    " 5 ",
    "+.5",
    "5.",
    "-0",
    "1e3",
    "3.172E-5",
    "12345678901234",
    "0.0001",
    "9999999999.7",
    "inf",
    "-Infinity",
    "1e999",
]
MISSING_VALUES = [None, "", "NA", "#N/A N/A", "null", "-nan"]
INVALID_VALUES_BY_COLUMN = [
    ("value_text", ["68F", "0x1A", "1d", "5\n", "none", " ", "１２", "1e", "."]),
    (
        "time_text",
        [
            "2024-02-30",
            "2024-06-01T24:00",
            "2024-6-1",
            " 2024-06-01",
            "2024-06-01Z",
            "0000-01-01",
        ],
    ),
    (
        "time_text",
        ["2024-06-01T00:00Z", "20240601T000000+0530", "2024-06-01 00:00:00.5-07"],
    ),
    ("time_text", ["2024-03-10T02:00:00", "2023-03-12 02:59:59.999999999"]),
]


def _generate_timestamps(start: datetime, rng: random.Random) -> list[datetime]:
    """Generate on- and off-grid times, with intervals around each threshold and one long gap."""
    times = [start]
    while len(times) < 330:
        time = times[-1] + timedelta(seconds=rng.choice(INTERVALS_IN_SECONDS))
        aligned_time = time + (datetime.min - time) % timedelta(minutes=15)
        gap = timedelta(days=2 if len(times) == 300 else 0)
        times.append((aligned_time if rng.random() < 0.5 else time) + gap)
    return times


def _generate_values(
    point: str, times: list[datetime], rng: random.Random
) -> Iterator[float]:
    """Yield readings with flatlines and spikes, or counter values that rise, dip and reset."""
    value, flatline_remaining = 1000.0, 0
    for time in times:
        flatline_remaining = (
            flatline_remaining - 1
            if flatline_remaining
            else rng.choice([0] * 40 + [6, 7, 8, 70])
        )
        if point in ("kWh", "WaterFlowTotal") and not flatline_remaining:
            value = rng.choice([value + 4.5] * 30 + [value / 2, value / 4, value - 1])
        elif not flatline_remaining:
            value = round(rng.gauss(50 + time.hour, 2), 2)
            value *= rng.choice([1] * 60 + [0, -9, 30])
        yield value


def _generate_feed(rng: random.Random) -> list[dict]:
    """Generate a meter feed with missing, corrected, duplicate, late and partly null readings."""
    rows = []
    for (building, device), start in DEVICE_TIMES.items():
        all_times = _generate_timestamps(start, rng)
        for point in POINTS + rng.sample(EDGE_CASE_POINTS, 3):
            times = all_times if point in POINTS else all_times[: rng.choice([1, 30])]
            for time, value in zip(times, _generate_values(point, times, rng)):
                for _ in range(rng.choice([0] + [1] * 12 + [2])):
                    row = {
                        "building": building,
                        "device": device,
                        "wall_time": time,
                        "point_name": point,
                        "reading": rng.choice(
                            [value] * 60 + [value + 1, math.nan, math.inf]
                        ),
                    }
                    delay = timedelta(hours=rng.choice([9] * 9 + [31.25, 32.25, 900]))
                    if rng.random() < 0.02:
                        row[rng.choice(list(row))] = None
                    row |= {"reading_id": len(rows), "received_at": time + delay}
                    rows += [row] * rng.choice([1] * 12 + [3])
    rng.shuffle(rows)
    return rows


def _format_timestamp(time: datetime, rng: random.Random) -> str:
    variants = [
        time.isoformat(),
        time.isoformat(" "),
        time.isoformat(timespec="microseconds") + "999",
    ]
    if not time.microsecond:
        variants.append(time.strftime("%Y%m%dT%H%M%S"))
    if time.time() == datetime.min.time():
        variants += [
            time.strftime("%Y-%m-%d"),
            time.strftime("%Y%m%d"),
            time.strftime("%Y-%m-%dT%H:%M"),
        ]
    return rng.choice(variants)


def _generate_file_rows(feed: list[dict], rng: random.Random) -> list[dict]:
    time_offset = timedelta(minutes=rng.choice([0, 0, 15, -60]))
    rows = []
    for device_key in rng.sample(list(DEVICE_TIMES), rng.choice([1, 1, 2])):
        start = DEVICE_TIMES[device_key] + timedelta(
            hours=rng.choice([0, 0, 26, 60, 110])
        )
        end = start + timedelta(hours=rng.choice([1, 8, 30]))
        device_rows = (
            row for row in feed if (row["building"], row["device"]) == device_key
        )
        for reading in (row for row in device_rows if start <= row["wall_time"] <= end):
            time = reading["wall_time"] + time_offset
            if (time.date(), time.hour) == (date(2024, 3, 10), 2) or rng.random() < 0.4:
                continue
            row = dict(zip(("building", "device"), device_key)) | {
                "time_text": _format_timestamp(time, rng),
                "point_name": reading["point_name"],
                "value_text": rng.choice(
                    [str(reading["reading"])] * 150 + VALID_VALUES
                ),
            }
            if rng.random() < 0.05:
                row[rng.choice(list(row))] = rng.choice(MISSING_VALUES)
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _generate_staged_files(
    feed: list[dict], rng: random.Random
) -> dict[int, list[dict]]:
    sorted_feed = sorted(
        (row for row in feed if row["wall_time"]), key=lambda row: row["wall_time"]
    )
    files = [_generate_file_rows(sorted_feed, rng) for _ in range(24)]

    def build_row(
        building="A", device="B_m", time="2024-01-31T23:45", point="kW", value="1"
    ) -> dict:
        return {
            "building": building,
            "device": device,
            "time_text": time,
            "point_name": point,
            "value_text": value,
        }

    files += [
        [build_row(), build_row() | {column: text}]
        for column, texts in INVALID_VALUES_BY_COLUMN
        for text in texts
    ]
    files += [
        [build_row(), build_row("A_B", "m", value="2")],
        [
            build_row("Q", value="inf"),
            build_row("Q", value="-inf"),
            build_row("Q", point="never", value=None),
        ],
        [build_row("R", time="2024-11-03 01:30")],
        [build_row(), build_row("S", value="NA")],
        [build_row(None), build_row(device=None, time="soon")],
        [build_row(point=None), build_row(point=None), build_row(point="")],
        [build_row(point=None), build_row(point=""), build_row(point="")],
        files[0][::-1],
        files[0],
    ]
    days = [str(date(2023, 1, 1) + timedelta(offset)) for offset in range(20)]
    overlapping_files = [
        [build_row("chain", time=day) for day in pair] for pair in zip(days, days[1:])
    ]
    files += rng.sample(overlapping_files, len(overlapping_files))
    return {(index - 3) * 30_000: rows for index, rows in enumerate(files)}


def _build_device_registry() -> list[dict]:
    device_keys = [
        *list(DEVICE_TIMES)[1:],
        *[("chain", f"link {index}") for index in range(25)],
    ]
    parent_ids = {
        0: 21,
        1: 21,
        2: 9,
        3: 26,
        4: 999,
        5: None,
        22: 22,
        23: 24,
        24: 25,
        25: 23,
        27: 4,
    }
    return [
        {
            "device_id": device_id,
            "building": building,
            "device": device,
            "parent_id": parent_ids.get(device_id, device_id - 1),
        }
        for device_id, (building, device) in enumerate(device_keys)
    ]


def write_table(output_dir: Path, name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def write_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    staged_files = _generate_staged_files(feed, rng)
    required_columns = ["value", "pointName", "timestamp", "device", "building"]
    headers = [required_columns] * 12 + [
        None,
        [],
        [None, *required_columns],
        ["Building", "device", "device"],
    ]
    paths = ["a.csv", "b.XLSX", "c.txt", "d.csv/e.xls", "d.csv/f/g.csv", ".csv", "csv"]
    requests = [
        *paths,
        " a.csv ",
        "A.csv",
        "d.csv",
        "d.csv/f",
        "d.csv/",
        "./a.csv",
        "d",
        " ",
        None,
    ]
    unit_overrides = [
        ("kW", "watts"),
        ("kW", None),
        ("PF", "no-units"),
        ("KW", "a"),
        ("KW", "b"),
        (None, "c"),
    ]
    tables = {
        "meter_feed": feed,
        "staged_rows": [
            row | {"file_id": file_id, "row_no": 300_000 * (index - 2)}
            for file_id, rows in staged_files.items()
            for index, row in enumerate(rows)
        ],
        "staged_files": [
            {
                "file_id": file_id,
                "file_name": f"50% of {file_id % 7}.csv",
                "header_names": rng.choice(headers),
                "received_at": datetime(2025, 1, rng.choice([15, 16])),
            }
            for file_id in [*list(staged_files)[1:], 1]
        ],
        "inbox_files": [
            {"file_path": path, "modified_at": SPRING, "file_bytes": b""}
            for path in paths
        ],
        "file_requests": [
            {"request_id": -index, "file_path": path}
            for index, path in enumerate(requests)
        ],
        "unit_overrides": [
            {"override_id": index, "point_name": point, "units": units}
            for index, (point, units) in enumerate(unit_overrides)
        ],
        "buildings": [
            {"building": "A", "campus": "north", "zone_name": "America/Havana"},
            {"building": "A_B", "campus": None, "zone_name": "UTC"},
            {"building": "../é ~*", "campus": "north", "zone_name": "america/new_york"},
            {"building": "unused", "campus": "south", "zone_name": "Nowhere/Land"},
        ],
        "devices": _build_device_registry(),
        "day_reviews": [],
        "events": [
            {
                "event_id": row["reading_id"],
                "ts": row["wall_time"],
                "user_id": rng.choice([1, 2, None]),
                "event_type": rng.choice(["click", "view", "View", None]),
                "value": row["reading"],
            }
            for row in feed
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
