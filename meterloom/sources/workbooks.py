"""Read the first sheet of many Excel workbooks in parallel.

Spark has no built-in Excel source. A workbook is a non-splittable ZIP archive of XML parts, but a
sheet is limited to about a million rows, so a single task can process a whole workbook.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from functools import partial
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom import storage
from meterloom.sources.listing import measure_files

# IDs of the built-in date and time number formats (ECMA-376, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_DATE_CODE = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")
# The format stores row numbers and string indexes as unsigned 32-bit integers.
_UINT32_RANGE = range(1 << 32)
_ROWS_PER_BATCH = 10_000


def read_workbooks(manifest_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Read the rows of each workbook in a manifest, with cell values as strings.

    ``columns`` maps header names to output columns. Row 0 of each file holds its ``header_names``.
    A file is unreadable (e.g. a legacy binary workbook) if any of its rows has a ``read_error``.
    """
    non_empty_df = manifest_df.filter(F.col("size_bytes") > 0)
    num_partitions, _ = measure_files(non_empty_df)
    cell_schema = ", ".join(f"{name} string" for name in columns.values())
    repartitioned_df = non_empty_df.select("file_id", "uri").repartition(num_partitions)
    return repartitioned_df.mapInArrow(
        partial(_read_files, columns=dict(columns)),
        f"file_id bigint, row_no bigint, {cell_schema}, header_names array<string>, read_error string",
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], columns: dict
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file_id": pa.int64(), "row_no": pa.int64()}
        | dict.fromkeys(columns.values(), pa.string())
        | {"header_names": pa.list_(pa.string()), "read_error": pa.string()}
    )
    rows = (
        row | {"file_id": file["file_id"]}
        for batch in batches
        for file in batch.to_pylist()
        for row in _read_file(file["uri"], columns)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _read_file(uri: str, columns: dict) -> Iterator[dict]:
    """Yield a workbook's rows, with a ``read_error`` row if it is unavailable or fails to decode.

    Other I/O errors fail the task so that Spark retries it.
    """
    try:
        with storage.open_reader(uri) as file:
            content = file.read()
    except storage.UNAVAILABLE_ERRORS as error:
        yield {"read_error": str(error)}
        return
    try:
        yield from _decode(content, columns)
    except Exception as error:
        yield {"read_error": f"Not a readable Office Open XML workbook: {error!a}"}


def _decode(content: bytes, columns: dict) -> Iterator[dict]:
    positions = None
    for row_number, cells in _Workbook(content).rows():
        if positions is None:
            header = cells if row_number == 1 else {1: None}
            first_pos = {
                name: pos for pos, name in sorted(header.items(), reverse=True)
            }
            positions = {
                columns[name]: first_pos[name] for name in columns if name in first_pos
            }
            yield {
                "row_no": 0,
                "header_names": [name or "" for name in header.values()],
            }
        if row_number > 1:
            values = {name: cells.get(pos) for name, pos in positions.items()}
            yield {"row_no": row_number - 1, **values}


class _Workbook:
    """Reader for a workbook's first sheet that resolves shared strings and date styles."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        rels = self._links(workbook_part)
        workbook = self._parse(workbook_part)
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self._sheet = rels[
            {name.rpartition("}")[2]: v for name, v in first_sheet.items()}["id"]
        ]
        self._strings = [
            _parse_rich_text(item) for item in self._parse(rels.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._parse(rels.get("styles")))
        self._counts_from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )

    def rows(self) -> Iterator[tuple[int, dict[int, str | None]]]:
        """Yield ``(row_number, {column_number: text})`` for each row with at least one cell."""
        number = 0
        for _, row in ElementTree.iterparse(self._archive.open(self._sheet)):
            if not row.tag.endswith("}row"):
                continue
            namespace = row.tag.removesuffix("row")
            number = _parse_uint32(row.get("r", number + 1))
            cells, column = {}, 0
            for cell in row.findall(namespace + "c"):
                column = _column_number(cell.get("r", "")) or column + 1
                cells[column] = self._text(cell, namespace)
            row.clear()
            if cells:
                yield number, cells

    def _parse(self, part: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(part))
            if part
            else Element("absent")
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        return rels

    def _text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return (
                "".join(map(_parse_rich_text, cell.findall(namespace + "is"))) or None
            )
        if cell_type == "e" or not raw_value:
            return None
        if cell_type == "s":
            return self._strings[_parse_uint32(raw_value)] or None
        if cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            return self._date_text(raw_value)
        return raw_value

    def _date_text(self, raw_value: str) -> str:
        days = float(raw_value)
        if self._counts_from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel's 1900 leap year bug: serial day 60 is the nonexistent 1900-02-29.
            epoch = datetime(1899, 12, 31 if days < 60 else 30)
        try:
            timestamp = epoch + timedelta(milliseconds=round(days * 86_400_000))
        except (OverflowError, ValueError):
            return raw_value
        return timestamp.isoformat(
            timespec="milliseconds" if timestamp.microsecond else "seconds"
        )


def _parse_uint32(raw_value: str | int) -> int:
    if (number := int(raw_value)) not in _UINT32_RANGE:
        raise ValueError(f"{raw_value} is out of range")
    return number


def _parse_rich_text(item: Element) -> str:
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = (item, *item.findall(namespace + "r"))
    text = "".join(run.findtext(namespace + "t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[int]:
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        codes = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).partition(
            ";"
        )[0]
        is_date[int(custom_format.attrib["numFmtId"])] = bool(_DATE_CODE.search(codes))
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        index for index, format_id in enumerate(format_ids) if is_date.get(format_id)
    }


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
