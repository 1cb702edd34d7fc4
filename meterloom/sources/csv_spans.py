"""Executor-side parsing of CSV byte ranges into records and fields."""

import codecs
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from meterloom import storage

UNCLOSED_QUOTE = "A quote is never closed"

_LOOKAHEAD_BYTES = 64 << 10
_LINES_PER_CHUNK = 4096

# Patterns for lines that end inside quotes, one per initial quote state. A quote opens only at
# the start of a field.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_UNQUOTED_SUFFIX = r'(?:[^",][^,]*)?'
_UP_TO_OPENING_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}")?{_UNQUOTED_SUFFIX},)*"'
_OPENS_QUOTE_PATTERN = rf"\A{_UP_TO_OPENING_QUOTE}{_QUOTED_TEXT}\z"
_STAYS_QUOTED_PATTERN = (
    rf'\A(?:{_QUOTED_TEXT}"{_UNQUOTED_SUFFIX},{_UP_TO_OPENING_QUOTE})?{_QUOTED_TEXT}\z'
)


class Unreadable(Exception):
    """Raised when a file cannot be read as CSV."""


class ProbeResult(NamedTuple):
    """A block's first record offset, number of records starting in it, and final quote state."""

    start: int
    records: int
    ends_quoted: bool


def probe_block(
    uri: str, start: int, end: int, file_size: int
) -> tuple[ProbeResult, ProbeResult]:
    """Probe the lines starting in a block, for both an unquoted and a quoted initial state."""
    try:
        with storage.open_reader(uri) as file:
            aligned_start = _find_line_start(file, start, end)
            aligned_end = (
                _find_line_start(file, end, file_size)
                if aligned_start < end
                else aligned_start
            )
            data = _read_range(file, aligned_start, aligned_end)
    except storage.UNAVAILABLE_ERRORS:
        # Count a placeholder record so that ``read_span`` runs and reports the error.
        return ProbeResult(start, 1, False), ProbeResult(start, 1, False)
    data += b"\n"
    line_ends = _line_ends(data)
    lines = _split_at_offsets(data, line_ends)
    line_starts = aligned_start + np.append(0, line_ends[:-1])
    non_empty = ~np.asarray(pc.is_in(lines, pa.array([b"\n", b"\r\n"], lines.type)))

    def build_result(starts_quoted: bool, quoted: np.ndarray) -> ProbeResult:
        starts_record = non_empty & ~np.append(starts_quoted, quoted[:-1])
        return ProbeResult(
            int(line_starts[starts_record.argmax()]),
            int(starts_record.sum()),
            bool(quoted[-1]),
        )

    quoted, num_state_dependent = np.zeros(len(lines), bool), len(lines)
    if b'"' in data:
        quoted, num_state_dependent = _ends_quoted(lines), _count_state_dependent_lines(
            lines
        )
    states_if_quoted = quoted ^ (np.arange(len(lines)) < num_state_dependent)
    # A file's first span must start at byte 0 so that a byte-order mark is detected.
    return build_result(False, quoted)._replace(start=aligned_start), build_result(
        True, states_if_quoted
    )


def read_span(
    uri: str, start: int, end: int, file_size: int
) -> tuple[list[str] | None, pa.Array]:
    """Return a file's header names and the records in a record-aligned byte range."""
    try:
        with storage.open_reader(uri) as file:
            if file.size() != file_size:
                raise Unreadable("The file has changed since it was listed")
            records, ends_quoted = _split_records(_read_range(file, start, end))
            leading_records = _read_leading_records(file, end) if start else records
    except storage.UNAVAILABLE_ERRORS as exc:
        raise Unreadable(exc) from exc
    if ends_quoted:
        raise Unreadable(UNCLOSED_QUOTE)
    try:
        header, decoded = (
            array.cast(pa.large_string()) for array in (leading_records[:1], records)
        )
    except pa.ArrowInvalid as exc:
        raise Unreadable("The text is not valid UTF-8") from exc
    try:
        header, decoded = header.cast(pa.string()), decoded.cast(pa.string())
    except pa.ArrowInvalid as exc:
        raise Unreadable(
            "A record is longer than the 2 GiB that a Spark row can hold"
        ) from exc
    return next(iter(split_fields(header, 1).to_pylist()), None), decoded


def split_fields(records: pa.StringArray, expected_width: int) -> pa.ListArray:
    """Split each record into unquoted fields with Arrow's CSV parser.

    The parser requires a fixed field count, so records of other widths are parsed in extra passes.
    """
    if not pc.any(pc.match_substring(records, '"')).as_py():
        return pc.split_pattern(records, ",")
    fields, skipped_by_width = _parse(records, expected_width)
    if not skipped_by_width:
        return fields
    reparsed = [
        _parse(records.take(indices), width)[0]
        for width, indices in skipped_by_width.items()
    ]
    skipped_indices = np.concatenate(list(skipped_by_width.values()))
    order = np.append(
        np.delete(np.arange(len(records)), skipped_indices), skipped_indices
    )
    return pa.concat_arrays([fields, *reparsed]).take(np.argsort(order))


def _parse(
    records: pa.StringArray, width: int
) -> tuple[pa.ListArray, dict[int, list[int]]]:
    """Parse records with ``width`` fields; also return skipped record indices grouped by width."""
    skipped_by_width = defaultdict(list)

    def handle_invalid_row(row: csv.InvalidRow) -> str:
        skipped_by_width[row.actual_columns].append(row.number - 2)
        return "skip"

    names = list(map(str, range(width)))
    (text,) = pc.binary_join(pa.ListArray.from_arrays([0, len(records)], records), "\n")
    body = text.as_buffer().to_pybytes()
    # Escape these literal bytes; otherwise the parser ends a line at CR and mishandles NUL.
    for byte in (b"\\", b"\r", b"\0"):
        body = body.replace(byte, b"\\" + byte)
    data = b"%s\n%s\n" % (",".join(names).encode(), body)
    table = csv.read_csv(
        pa.BufferReader(data),
        csv.ReadOptions(use_threads=False, block_size=len(data)),
        csv.ParseOptions(
            escape_char="\\",
            newlines_in_values=True,
            invalid_row_handler=handle_invalid_row,
        ),
        csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()), check_utf8=False
        ),
    )
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in table.columns]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(width, -1).T.ravel()
    )
    return (
        pa.ListArray.from_arrays(np.arange(len(table) + 1) * width, row_major),
        skipped_by_width,
    )


def _split_records(data: bytes) -> tuple[pa.LargeBinaryArray, bool]:
    """Return the non-empty records and final quote state of data that starts outside quotes."""
    data += b"\n"
    line_ends = _line_ends(data)
    quoted = (
        _ends_quoted(_split_at_offsets(data, line_ends))
        if b'"' in data
        else np.zeros(len(line_ends), bool)
    )
    records = pc.binary_slice(
        _split_at_offsets(data, np.append(line_ends[:-1][~quoted[:-1]], len(data))),
        0,
        -1,
    )
    if b"\r" in data:
        records = pc.if_else(
            pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
        )
    return records.filter(pc.greater(pc.binary_length(records), 0)), bool(quoted[-1])


def _ends_quoted(lines: pa.LargeBinaryArray) -> np.ndarray:
    """Return a mask of the lines that end inside quotes, assuming an unquoted initial state.

    Each line preserves the quote state, toggles it, or resets it to a fixed value.
    """
    opens_quote = np.asarray(pc.match_substring_regex(lines, _OPENS_QUOTE_PATTERN))
    if not opens_quote.any():
        return opens_quote
    stays_quoted = np.asarray(pc.match_substring_regex(lines, _STAYS_QUOTED_PATTERN))
    toggle_count = np.cumsum(opens_quote)
    count_before_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, toggle_count - opens_quote, 0)
    )
    return (toggle_count - count_before_reset) % 2 == 1


def _count_state_dependent_lines(lines: pa.LargeBinaryArray) -> int:
    """Count the leading lines whose final quote state depends on the initial state."""
    for start in range(0, len(lines), _LINES_PER_CHUNK):
        chunk = lines[start : start + _LINES_PER_CHUNK]
        end_states = (
            pc.match_substring_regex(chunk, pattern)
            for pattern in (_OPENS_QUOTE_PATTERN, _STAYS_QUOTED_PATTERN)
        )
        resets_state = np.asarray(pc.equal(*end_states))
        if resets_state.any():
            return start + int(resets_state.argmax())
    return len(lines)


def _line_ends(data: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1


def _split_at_offsets(data: bytes, end_offsets: np.ndarray) -> pa.LargeBinaryArray:
    offsets = pa.py_buffer(np.append(0, end_offsets).astype(np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(end_offsets), [None, offsets, pa.py_buffer(data)]
    )


def _read_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    data = file.read_at(end - start, start)
    return data.removeprefix(codecs.BOM_UTF8) if start == 0 else data


def _find_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``position``, capped at ``limit``."""
    if position == 0:
        return 0
    for offset in range(position - 1, limit, _LOOKAHEAD_BYTES):
        newline_index = file.read_at(
            min(_LOOKAHEAD_BYTES, limit - offset), offset
        ).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index + 1
    return limit


def _read_leading_records(file: pa.NativeFile, limit: int) -> pa.LargeBinaryArray:
    """Read records from the start of a file until at least the first is complete."""
    length = _LOOKAHEAD_BYTES
    while True:
        records, _ = _split_records(_read_range(file, 0, min(length, limit)))
        if len(records) > 1 or length >= limit:
            return records
        length *= 2
