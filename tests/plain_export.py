"""Simple, unoptimized, single-machine reference implementation of file parsing and export."""

import io
import math
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from xml.etree import ElementTree
from zoneinfo import ZoneInfo

from meterloom.functions.cells import NULL_TOKENS
from meterloom.functions.units import STANDARD_UNITS
from meterloom.model import REQUIRED_COLUMNS
from meterloom.plans.run import RECORDS_FOLDER

PACIFIC = ZoneInfo("America/Los_Angeles")


class Row(NamedTuple):
    row_no: int
    building: str | None
    device: str | None
    time: str | None
    point: str | None
    value: str | None


def csv_records(content: bytes) -> list[list[str]] | None:
    """Parse CSV records one character at a time. Return None if the file is malformed."""
    try:
        text = content.decode("utf-8-sig") + "\n"
    except UnicodeDecodeError:
        return None
    records, fields, state = [], [""], "field start"
    for index, character in enumerate(text):
        if state == "quoted":
            state = "after quote" if character == '"' else state
            fields[-1] += character * (character != '"')
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "after quote")
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "field start"
        elif character == "\n":
            records += [fields] * (len(fields) > 1 or state != "field start")
            fields, state = [""], "field start"
        elif text[index : index + 2] != "\r\n":
            fields[-1], state = fields[-1] + character, "plain"
    has_extra_fields = any(len(record) > len(records[0]) for record in records)
    return None if state == "quoted" or has_extra_fields else records


def sheet_records(content: bytes) -> list[list[str] | None] | None:
    """Parse the first worksheet, treating every styled cell as a date. Return None if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_xml = archive.read("xl/workbook.xml").decode()
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    first_sheet_id = re.search(r'r:id="(\w+)"', workbook_xml)[1]
    sheet = ElementTree.fromstring(
        archive.read(
            "xl/" + relationships.find(f"*[@Id='{first_sheet_id}']").get("Target")
        )
    )
    shared_strings = [
        "".join(item.itertext())
        for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )
    rows = defaultdict(lambda: [""] * 26)
    for cell in sheet.findall(".//{*}c"):
        text = cell.findtext("{*}v") or "".join(cell.itertext())
        if cell.get("s"):
            timestamp = epoch + timedelta(seconds=round(float(text) * 86400, 3))
            text = timestamp.isoformat(timespec="milliseconds").removesuffix(".000")
        text = (
            shared_strings[int(text)]
            if cell.get("t") == "s"
            else text * (cell.get("t") != "e")
        )
        rows[int(cell.get("r")[1:])][ord(cell.get("r")[0]) - ord("A")] = text
    return [rows.get(row_index + 1) for row_index in range(max(rows, default=0))]


def number(text: str | None) -> float | None:
    cleaned = (text or "").replace(",", "").strip(" ")
    is_number = re.fullmatch(
        r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)",
        cleaned.lower(),
    )
    return float(cleaned) if is_number else None


def wall_time(text: str) -> datetime | None:
    format_mask = re.sub("[0-9]", "9", text)
    if not re.fullmatch(
        r"9999-99-99([T ]99:99(:99(\.9{1,9})?)?)?|9{8}(T9{6})?", format_mask
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def instants(local_time: datetime, zone: ZoneInfo = PACIFIC) -> list[datetime]:
    """Return the UTC instants for a local time: none in a DST gap, two in an overlap."""
    candidates = {
        local_time.replace(tzinfo=zone, fold=fold).astimezone(UTC) for fold in (0, 1)
    }
    return [
        instant
        for instant in candidates
        if instant.astimezone(zone).replace(tzinfo=None) == local_time
    ]


def correct_timestamp(text: str) -> datetime | None:
    candidates = instants(wall_time(text))
    return (
        (candidates[0] + timedelta(minutes=15)).astimezone(PACIFIC)
        if len(candidates) == 1
        else None
    )


def _has_timezone(text: str) -> bool:
    match = re.fullmatch(r"(.*[T ].*?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)", text)
    return bool(match and wall_time(match[1]))


class Upload:
    """A parsed input file and its validation result."""

    def __init__(self, name: str, content: bytes):
        self.name = name
        self.is_csv = name.lower().endswith(".csv")
        records = (csv_records if self.is_csv or not content else sheet_records)(
            content
        )
        header = records[0] if records else []
        self.missing = [name for name in REQUIRED_COLUMNS if name not in header]
        self.raw_rows = [
            Row(
                row_no,
                *[
                    (record + [""] * len(header))[header.index(name)] or None
                    for name in REQUIRED_COLUMNS
                ],
            )
            for row_no, record in enumerate([] if self.missing else records[1:], 1)
            if record
        ]
        self.rows = [
            Row(*[None if cell in NULL_TOKENS else cell for cell in row])
            for row in self.raw_rows
        ]
        self.complete = [row for row in self.rows if None not in row]
        self.error = "PARSE_ERROR" if records is None else self._error(header)

    def _error(self, header: list[str]) -> str | None:
        times = {row.time for row in self.complete}
        if header and self.missing:
            return "MISSING_COLUMNS"
        if not self.rows:
            return "EMPTY_INPUT"
        if any(row.value and number(row.value) is None for row in self.rows):
            return "NON_NUMERIC_VALUE"
        if not all(wall_time(time) or _has_timezone(time) for time in times):
            return "BAD_TIMESTAMP"
        if any(map(_has_timezone, times)):
            return "ZONED_TIMESTAMP"
        if not all(instants(wall_time(time)) for time in times):
            return "NONEXISTENT_TIME"
        devices_with_valid_time = {
            row[1:3] for row in self.complete if correct_timestamp(row.time)
        }
        return (
            "NO_VALID_TIMESTAMP"
            if set(self.devices()) - devices_with_valid_time
            else None
        )

    def devices(self) -> list[tuple[str, str]]:
        return sorted({row[1:3] for row in self.rows if row.building and row.device})


@dataclass
class Export:
    source: str
    building: str
    device: str
    stem: str
    data: list[list[str]]
    units: list[tuple[str, str, str | None]]


def line(fields) -> str:
    return ",".join('"' + (field or "").replace('"', '""') + '"' for field in fields)


def build_exports(uploads: list[Upload]) -> dict[str, Export]:
    """Return the expected export for each folder. Later uploads overwrite earlier ones."""
    exports_by_folder = {}
    for upload in uploads:
        for building, device in [] if upload.error else upload.devices():
            rows = [
                row
                for row in upload.rows
                if row[1:3] == (building, device) and row.point
            ]
            values = defaultdict(list)
            for row in rows:
                if None not in row:
                    values[row.time, row.point].append(number(row.value))
            means = {
                cell: sum(readings) / len(readings) for cell, readings in values.items()
            }
            formatted = {
                cell: f"{mean:.10g}"
                for cell, mean in means.items()
                if not math.isnan(mean)
            }
            times, points = (sorted(set(part)) for part in zip(*values))
            data = [["timestamp", *points]] + [
                [
                    str(correct_timestamp(time) or ""),
                    *[formatted.get((time, point), "") for point in points],
                ]
                for time in times
            ]
            dates = [
                correct_timestamp(time).date()
                for time in times
                if correct_timestamp(time)
            ]
            name = f"{building}_{device}".encode()
            stem = re.sub(
                rb"[^A-Za-z0-9._-]", lambda match: b"%%%02X" % match[0][0], name
            ).decode()
            distinct_points = dict.fromkeys(row.point for row in rows)
            units = [
                (device, point, STANDARD_UNITS.get(point)) for point in distinct_points
            ]
            exports_by_folder[f"{stem}_{min(dates)}_{max(dates)}"] = Export(
                upload.name, building, device, stem, data, units
            )
    return exports_by_folder


def build_expected_csv_files(uploads: list[Upload]) -> dict[str, str]:
    """Return the expected contents of each data and units file, keyed by relative output path."""
    files = {}
    for folder, export in build_exports(uploads).items():
        units = [("Device Id", "Field Name", "Units"), *export.units]
        for suffix, records in ((".csv", export.data), ("_units.csv", units)):
            files[f"{folder}/{export.stem}{suffix}"] = "".join(
                line(record) + "\n" for record in records
            )
    return files


def read_output_files(destination: Path, pattern: str = "*/*") -> dict[str, str]:
    """Return output file contents keyed by relative path, excluding the records folder."""
    return {
        str(path.relative_to(destination)): path.read_bytes().decode()
        for path in Path(destination).glob(pattern)
        if path.is_file() and RECORDS_FOLDER not in path.parts
    }
