"""Tests for directory listing and the CSV and Excel readers. Corrupt files are synthetic."""

import codecs
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom import storage
from meterloom.model import InputError
from meterloom.sinks.store import Store
from meterloom.sources import scans
from meterloom.sources.csv_files import read_records
from meterloom.sources.csv_spans import (
    UNCLOSED_QUOTE,
    Unreadable,
    probe_block,
    read_span,
    split_fields,
)
from meterloom.sources.listing import list_directory, list_entries
from tests.builders import build_csv, write_files, build_text_cells, build_workbook
from tests.comparison import assert_rows, collect_rows
from tests.plain_export import csv_records


def generate_random_csv(rng: random.Random) -> bytes:
    tokens = [
        "a",
        "é",
        "🔋",
        " ",
        ",",
        ",",
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\r\n",
        '"\n',
        "\r",
        "\\",
        "\0",
    ]
    prefix = rng.choice([b"", codecs.BOM_UTF8]) + rng.choice([b"", b"\n\r\n"])
    header = rng.choice([b"a,b,c,d,e,f,g,h", b'"a\n""b",,,,,,,,,'])
    body = "".join(rng.choices(tokens, k=rng.randrange(60))).encode()
    return prefix + header + b"\n" + body + rng.choice([b""] * 20 + [b"\xff"])


@pytest.mark.parametrize("block_bytes", [1, 7, 40, 1 << 20])
def test_csv_records_are_independent_of_block_size(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    files = {f"{i}.csv": generate_random_csv(rng) for i in range(300)}
    expected = {name: csv_records(content) for name, content in files.items()}
    listing_df = list_directory(spark, write_files(tmp_path, files))

    records_df = read_records(listing_df, "file_path", block_bytes).select(
        "file_path", "row_no", "fields", "header_names", "read_error"
    )
    actual = collect_rows(records_df)

    unreadable_files = {name for name, *_, error in actual if error}
    assert unreadable_files == {name for name in files if expected[name] is None}
    assert 30 < len(unreadable_files) < 200
    assert sorted(row for row in actual if row[0] not in unreadable_files) == sorted(
        (name, row_no, record, expected[name][0], None)
        for name in files
        for row_no, record in enumerate(expected[name] or [])
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.text('a,"\r\né\\\0\ufeff', max_size=30))
def test_record_and_field_splitting_matches_reference_parser(tmp_path_factory, body):
    content = ("," * 30 + "\n" + body).encode()
    path = (
        write_files(tmp_path_factory.getbasetemp(), {"framed.csv": content})
        / "framed.csv"
    )
    try:
        header, records = read_span(str(path), 0, len(content), len(content))
        fields = split_fields(records, len(header)).to_pylist()
    except Unreadable:
        fields = None
    assert fields == csv_records(content)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(["a", ",", '"', ',"', "\r", "\n", '"\r\r\n']), max_size=25)
)
def test_probe_block_splits_at_record_boundaries(tmp_path_factory, tokens):
    content = codecs.BOM_UTF8 + ("," * 30 + "\n" + "".join(tokens)).encode()
    path = str(
        write_files(tmp_path_factory.getbasetemp(), {"probed.csv": content})
        / "probed.csv"
    )
    size, in_quotes, spans = len(content), False, []
    for start in range(0, size, 7):
        probe = probe_block(path, start, min(start + 7, size), size)[in_quotes]
        in_quotes = probe.ends_quoted
        spans += [probe] if probe.records else []
    assert in_quotes == (csv_records(content) is None)
    if not in_quotes:
        ends = [span.start for span in spans[1:]] + [size]
        batches = [
            read_span(path, span.start, end, size)[1] for span, end in zip(spans, ends)
        ]
        assert list(map(len, batches)) == [span.records for span in spans]
        fields = [
            row for records in batches for row in split_fields(records, 31).to_pylist()
        ]
        assert fields == csv_records(content)


def test_record_can_span_multiple_blocks(spark, tmp_path):
    note = "a line of a long note, with \0 in it\n" * 20_000
    files = {
        "long.csv": f'a,b\n1,"{note}"\n2,x\n',
        "open.csv": f'a,b\n1,"{note}\n2,x\n',
    }
    listing_df = list_directory(
        spark, write_files(tmp_path, {n: t.encode() for n, t in files.items()})
    )
    records_df = read_records(listing_df, "file_path", 5000).select(
        "file_path", "fields", "read_error"
    )
    valid_rows = [
        ("long.csv", fields, None) for fields in (["a", "b"], ["1", note], ["2", "x"])
    ]
    assert sorted(collect_rows(records_df)) == [
        *sorted(valid_rows),
        ("open.csv", None, UNCLOSED_QUOTE),
    ]


def test_listing_is_paginated_and_sorted_by_spark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("meterloom.sources.listing._ENTRIES_PER_PAGE", 4)
    names = ["_hidden", ".dotted", *(f"{i}.csv" for i in range(8))]
    write_files(tmp_path, dict.fromkeys(names, b""))
    assert len(list_entries(spark, tmp_path).inputFiles()) == 3
    listed_files = collect_rows(
        list_directory(spark, tmp_path).select("file_id", "file_path")
    )
    assert [name for _, name in sorted(listed_files)] == sorted(names)
    hadoop_entries = storage._iterate_with_hadoop(spark, str(tmp_path))
    assert sorted(entry[:3] for entry in hadoop_entries) == [
        (name, False, 0) for name in sorted(names)
    ]


def test_file_grown_or_deleted_after_listing_reports_read_error(spark, tmp_path):
    files = dict.fromkeys(
        ("grows.csv", "vanishes.csv", "stays.csv"), build_csv("B,d,t,p,1")
    )
    listing_df = list_directory(spark, write_files(tmp_path, files))
    write_files(tmp_path, {"grows.csv": build_csv("B,d,t,p,1000")})
    (tmp_path / "vanishes.csv").unlink()
    for block_bytes in (10, 1000):
        failed_df = read_records(listing_df, "file_path", block_bytes).filter(
            "read_error IS NOT NULL"
        )
        assert_rows(
            failed_df.select("file_path").distinct(),
            [("grows.csv",), ("vanishes.csv",)],
        )


def test_manifest_lists_top_level_input_files_in_code_point_order(spark, tmp_path):
    files = {
        "b [1]%20.CSV": b"12",
        "_a.xls": b"",
        ".Z:é.xlsx": b"1",
        "c.txt": b"",
        "d.csv/e.csv": b"",
    }
    assert_rows(
        scans.list_inputs(spark, write_files(tmp_path, files)),
        [
            (".Z:é.xlsx", "xlsx", 1, 1),
            ("_a.xls", "xls", 0, 2),
            ("b [1]%20.CSV", "csv", 2, 3),
        ],
    )


def test_empty_directory_returns_empty_manifest_and_missing_directory_raises(
    spark, tmp_path
):
    assert scans.list_inputs(spark, tmp_path).isEmpty()
    with pytest.raises(InputError):
        scans.list_inputs(spark, tmp_path / "absent")


def test_scan_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    files = {
        "plain.csv": build_csv("B,007,t, kW,N/A", "", 'B,""'),
        "shuffled.csv": build_csv(
            '"1,5",x,p,t,d,B,2',
            header="value,note,pointName,timestamp,device,building,value",
        ),
        "ragged.csv": build_csv("B,d,t,p,1", "B,d,t,p,1,extra"),
        "narrow.csv": build_csv("B,t,p", header="building,timestamp,pointName"),
    }
    report_store = Store(spark, tmp_path / "report")
    assert_rows(
        scans.scan_csv(write_files(tmp_path / "in", files), report_store),
        [
            ("plain.csv", 1, "B", "007", "t", " kW", "N/A"),
            ("plain.csv", 2, "B", None, None, None, None),
            ("shuffled.csv", 1, "B", "d", "t", "p", "1,5"),
        ],
    )
    assert_rows(
        report_store.read(scans.SKIPPED_FILES),
        [
            ("ragged.csv", "Row 2 has more fields than the header"),
            ("narrow.csv", "The header lacks device, value"),
        ],
    )


def test_scan_excel_reads_all_cell_types(spark, tmp_path):
    shared_strings = (
        "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>sound</t></rPh></si>"
        "<si><t>a_x000D_</t></si>"
    )
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c><v>7</v></c><c s="1"><v>45672.5</v></c>'
        '<c t="s"><v>1</v></c><c s="3"><v>5</v></c></row>'
        '<row r="4"/><row r="6"><c r="C6" s="2"><v>45672.000002894</v></c>'
        '<c r="D6" t="str"><f>"k"&amp;"W"</f><v>kW</v></c>'
        f'{build_text_cells("1,200")}<c r="AA6"><v>1</v></c></row>'
        f'<row>{build_text_cells("NA", " m ")}<c t="d"><v>2025-01-15</v></c><c t="e"><v>#REF!</v></c>'
        "<c><f>1+1</f><v>2</v></c></row>"
        '<row><c r="C8" s="1"><v>1e30</v></c></row>'
    )
    files = {
        "book.xlsx": build_workbook(rows_xml, shared_strings),
        "mac.XLS": build_workbook(
            '<row><c r="C2" s="1"><v>0.25</v></c></row>', from_1904=True
        ),
    }
    assert_rows(
        scans.scan_excel(
            write_files(tmp_path / "in", files), Store(spark, tmp_path / "report")
        ),
        [
            ("book.xlsx", 1, "rich text", "7", "2025-01-15T12:00:00", "a\r", 5.0),
            ("book.xlsx", 5, None, None, "2025-01-15T00:00:00.250", "kW", 1200.0),
            ("book.xlsx", 6, None, " m ", "2025-01-15", None, 2.0),
            ("book.xlsx", 7, None, None, "1e30", None, None),
            ("mac.XLS", 1, None, None, "1904-01-01T06:00:00", None, None),
        ],
    )


def test_scan_excel_reports_and_skips_corrupt_workbooks(spark, tmp_path):
    row_xml = f"<row>{build_text_cells('B', 'd', 't', 'p', '1')}</row>"
    valid_workbook = build_workbook(row_xml)
    rng = random.Random(0)
    corrupt_files = {
        "legacy.xls": b"\xd0\xcf\x11\xe0" + bytes(100),
        "cut.xlsx": valid_workbook[:200],
        "zero.xlsx": b"",
        "bad xml.xlsx": build_workbook(row_xml + "<row><c>"),
        "bad index.xlsx": build_workbook(row_xml + '<row><c t="s"><v>9</v></c></row>'),
        "no header.xlsx": build_workbook(row_xml, header=""),
    }
    positions = [rng.randrange(len(valid_workbook)) for _ in range(400)]
    fuzzed_files = {
        f"mangled {pos}.xlsx": valid_workbook[:pos]
        + rng.randbytes(2)
        + valid_workbook[pos + 2 :]
        for pos in positions
    }
    report_store = Store(spark, tmp_path / "report")

    rows_df = scans.scan_excel(
        write_files(
            tmp_path / "in",
            corrupt_files | fuzzed_files | {"good.xlsx": valid_workbook},
        ),
        report_store,
    )

    skipped_files = {
        name for name, _ in collect_rows(report_store.read(scans.SKIPPED_FILES))
    }
    assert set(corrupt_files) <= skipped_files
    assert_rows(
        rows_df,
        [
            (name, 1, "B", "d", "t", "p", 1.0)
            for name in {"good.xlsx", *fuzzed_files} - skipped_files
        ],
    )
