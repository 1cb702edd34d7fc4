"""Tests for the export jobs, including exact output contents. Invalid input files are synthetic."""

import os
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from meterloom import storage
from meterloom.functions.clock import Clock
from meterloom.functions.naming import LOG_NAME
from meterloom.model import UploadBatch, InputError
from meterloom.options import Options
from meterloom.plans import export, gating
from meterloom.plans.run import RECORDS_FOLDER, ExportRun, build_export_inventory
from meterloom.sinks.store import Store
from meterloom.sources.exports import ExportTree
from meterloom.sources.listing import filter_input_files, list_directory
from meterloom.sources.tables import SCHEMAS, read_table
from meterloom.sources.uploads import read_uploads
from tests.builders import (
    build_csv,
    write_files,
    table,
    build_text_cells,
    build_corrupt_workbooks,
    build_workbook,
)
from tests.comparison import assert_rows, collect_rows
from tests.plain_export import Upload, build_expected_csv_files, line, read_output_files

DATE_RANGE = "2025-01-15_2025-01-15"


def reading(device: str, value: str = "1", time: str = "2025-01-15T00:00:00") -> str:
    return f"B,{device},{time},kW,{value}"


def build_expected_csv(value: str) -> str:
    return f'"timestamp","kW"\n"2025-01-15 00:15:00-08:00","{value}"\n'


def get_modification_times(destination) -> dict:
    return {
        name: (destination / name).stat().st_mtime_ns
        for name in read_output_files(destination)
    }


def test_export_writes_data_units_and_log_files_per_device(spark, tmp_path):
    content = build_csv(
        'B1,m1,2025-01-15T00:00:00,kW,"1,000"',
        "B1,m1,2025-01-15T00:00:00,kW,2000",
        "B1,m1,2025-01-15T00:00:00,kW,N/A",
        "B1,m1,2025-01-15 00:00:00,kW,7",
        "B1,m1,2025-01-15T00:15:00,PF,",
        "B1,m1,2025-01-31T23:45:00,fan.speed,3",
        "B1,m1,2025-01-31T23:45:00,KW,4",
        "B1,m1,2024-11-03T01:00:00,kW,8",
        "B1,m1,2024-11-03T01:30:00,kW,9",
        "B1,m1,not a time,,9",
        "NA,m3,2025-01-15T00:00:00,kW,6",
    )
    export.export_file(spark, write_files(tmp_path, {"in.csv": content}) / "in.csv")

    folder = "B1_m1_2025-01-15_2025-02-01"
    assert read_output_files(tmp_path) == {
        f"{folder}/B1_m1.csv": (
            '"timestamp","KW","fan.speed","kW"\n'
            '"","","","8"\n'
            '"","","","9"\n'
            '"2025-01-15 00:15:00-08:00","","","7"\n'
            '"2025-01-15 00:15:00-08:00","","","1500"\n'
            '"2025-02-01 00:00:00-08:00","4","3",""\n'
        ),
        f"{folder}/B1_m1_units.csv": (
            '"Device Id","Field Name","Units"\n'
            '"m1","kW","kilowatts"\n"m1","PF","no-units"\n"m1","fan.speed",""\n"m1","KW",""\n'
        ),
        f"{folder}/{LOG_NAME}": (
            "INFO: Input File Path: in.csv\n"
            "INFO: Action Performed: Pivoting and Timestamp Formatting\n"
            f"INFO: Output File Path: {folder}/B1_m1.csv, Date Range: 2025-01-15 to 2025-02-01\n"
            f"INFO: Output Unit File Path: {folder}/B1_m1_units.csv\n"
            "WARNING: The following field(s) is not recognized: fan.speed, KW. "
            "Please review and add units if the field(s) is valid.\n"
        ),
    }


def test_invalid_files_produce_no_output_and_do_not_block_valid_files(spark, tmp_path):
    invalid_files = {
        "zero.csv": (b"", "EMPTY_INPUT"),
        "zero.xlsx": (b"", "EMPTY_INPUT"),
        "blank.csv": (b"\xef\xbb\xbf\r\n\n", "EMPTY_INPUT"),
        "header.csv": (build_csv(), "EMPTY_INPUT"),
        "legacy.xls": (b"\xd0\xcf\x11\xe0", "PARSE_ERROR"),
        "ragged.csv": (build_csv(reading("a"), reading("a", "1,2")), "PARSE_ERROR"),
        "quote.csv": (build_csv(reading("a", '"1')), "PARSE_ERROR"),
        "latin.csv": (build_csv(reading("a")) + b"\xe9", "PARSE_ERROR"),
        "narrow.csv": (
            build_csv(header="building,timestamp,pointName"),
            "MISSING_COLUMNS",
        ),
        "word.csv": (
            build_csv(reading("a", time="soon"), ",,,,72F"),
            "NON_NUMERIC_VALUE",
        ),
        "x.csv": (
            build_csv(reading("a"), reading("b", time="01/15/2025")),
            "BAD_TIMESTAMP",
        ),
        "zoned.csv": (
            build_csv(reading("a", time="2025-01-15T00:00:00Z")),
            "ZONED_TIMESTAMP",
        ),
        "spring.csv": (
            build_csv(reading("a", time="2025-03-09T02:30")),
            "NONEXISTENT_TIME",
        ),
        "autumn.csv": (
            build_csv(reading("a"), reading("b", time="2025-11-02T01:30")),
            "NO_VALID_TIMESTAMP",
        ),
    } | {
        name: (content, "PARSE_ERROR")
        for name, content in build_corrupt_workbooks().items()
    }
    valid_csv_files = {
        "_hidden [1].csv": build_csv(reading("007"), "../x,/,2025-01-15,kW,1"),
        "clash.CSV": build_csv("A_B,C,2025-01-15,kW,2", "A,B_C,2025-01-15,kW,1"),
        "v1.csv": build_csv(reading("a", "1"), reading("a", "1", "2025-01-15T05:00")),
        "v2.csv": build_csv(reading("a", "2")),
    }
    other_files = {
        "book.xlsx": build_workbook(
            f"<row>{build_text_cells('B', 'book', '2025-01-15', 'kW', '1,200')}</row>"
        ),
        "notes.txt": build_csv(reading("text")),
        "sub/inner.csv": build_csv(reading("inner")),
    }
    input_dir = write_files(
        tmp_path / "in",
        valid_csv_files
        | other_files
        | {name: case[0] for name, case in invalid_files.items()},
    )

    run = export.export_directory(spark, input_dir, tmp_path / "new [é]" / "out")

    written = read_output_files(run.destination, "*/*.csv")
    assert written.pop(f"B_book_{DATE_RANGE}/B_book.csv") == build_expected_csv("1200")
    assert written.pop(f"B_book_{DATE_RANGE}/B_book_units.csv")
    assert written == build_expected_csv_files(
        [Upload(*file) for file in sorted(valid_csv_files.items())]
    )
    assert (
        written[f"B_a_{DATE_RANGE}/B_a.csv"]
        == written[f"A_B_C_{DATE_RANGE}/A_B_C.csv"]
        == build_expected_csv("2")
    )
    error_codes = dict.fromkeys([*valid_csv_files, "book.xlsx"]) | {
        name: case[1] for name, case in invalid_files.items()
    }
    assert_rows(run.status().select("file_name", "error_code"), error_codes.items())
    totals = [("total", "", 22), ("successful", "", 5), ("failed", "", 17)]
    assert_rows(
        run.summary().drop("reason"),
        totals + [("failure", name, 1) for name in invalid_files],
    )
    validation_df = gating.validate_directory(
        input_dir, Store(spark, tmp_path / "status")
    )
    assert_rows(
        validation_df.drop("file_id"), collect_rows(run.status().drop("file_id"))
    )


@pytest.mark.parametrize(
    "options",
    [Options(), Options(block_bytes=3000, large_export_bytes=20_000)],
    ids=["whole files", "split files"],
)
def test_edge_case_exports_match_sequential_reference(
    spark, awkward_dir, tmp_path, options, small_tasks
):
    files = {}
    for file_id, _, *cells in sorted(
        collect_rows(read_table(spark, awkward_dir, "staged_rows"))
    ):
        files.setdefault(f"{file_id}.csv", []).append(line(cells))
    files = {name: build_csv(*lines) for name, lines in sorted(files.items())}

    export.export_directory(spark, write_files(tmp_path, files), options=options)

    expected = build_expected_csv_files([Upload(*file) for file in files.items()])
    assert read_output_files(tmp_path, "*/*.csv") == expected
    lines = sorted(collect_rows(ExportTree(spark, tmp_path, options).lines()))
    expected_data = [
        text
        for name, text in sorted(expected.items())
        if not name.endswith("_units.csv")
    ]
    assert "".join(f"{text}\n" for _, _, text in lines) == "".join(expected_data)


def test_list_order_sets_precedence_and_rejected_paths_are_reported(spark, tmp_path):
    files = {
        "sub/z.csv": build_csv(reading("a", "1")),
        "a.csv": build_csv(reading("a", "2")),
        "n.txt": b"",
    }
    rejection_reasons = {
        "": "BLANK",
        "sub/z.csv": None,
        " a.csv ": None,
        "sub/z.csv ": "REPEATED",
        "sub": "DIRECTORY",
        "A.csv": "NOT_FOUND",
        "sub/../a.csv": "NOT_FOUND",
        "a.csv/b.csv": "NOT_FOUND",
        "x" * 300: "NOT_FOUND",
        "\0.csv": "NOT_FOUND",
        "n.txt": "UNSUPPORTED_FORMAT",
    }

    run = export.export_files(
        spark, list(rejection_reasons), root=write_files(tmp_path, files)
    )

    assert read_output_files(tmp_path / "sub")[
        f"B_a_{DATE_RANGE}/B_a.csv"
    ] == build_expected_csv("2")
    rejected = [
        (request_id, reason)
        for request_id, reason in enumerate(rejection_reasons.values(), 1)
        if reason
    ]
    assert_rows(run.refused().select("request_id", "verdict"), rejected)


def test_equivalent_paths_are_deduplicated(spark, tmp_path):
    write_files(tmp_path, {"a.csv": build_csv(reading("a"))})
    run = export.export_files(spark, [tmp_path / "a.csv", f"{tmp_path}/./a.csv"])
    assert_rows(run.refused(), [(2, f"{tmp_path}/a.csv", "REPEATED")])
    assert_rows(run.plan().select("file_name"), [(f"{tmp_path}/a.csv",)])


def test_run_finishes_when_all_paths_are_rejected(spark, tmp_path):
    run = export.export_files(spark, [tmp_path / "absent.csv"], tmp_path)
    assert_rows(run.refused().select("verdict"), [("NOT_FOUND",)])
    assert run.is_finished() and read_output_files(tmp_path) == {}


@pytest.mark.parametrize("name", ["absent.csv", "folder.csv", "notes.txt"])
def test_invalid_input_path_raises_input_error(spark, tmp_path, name):
    write_files(
        tmp_path,
        {
            "folder.csv/a.csv": build_csv(reading("a")),
            "notes.txt": build_csv(reading("a")),
        },
    )
    with pytest.raises(InputError):
        export.export_file(spark, tmp_path / name)
    with pytest.raises(InputError):
        export.export_directory(spark, tmp_path)
    assert not (tmp_path / RECORDS_FOLDER).exists()


def test_second_run_overwrites_only_matching_exports(spark, tmp_path):
    output_dir = tmp_path / "out"
    first_csv = build_csv(
        reading("a"), reading("a", time="2025-01-15T09:00"), reading("b")
    )
    export.export_directory(
        spark, write_files(tmp_path / "first", {"1.csv": first_csv}), output_dir
    )
    write_files(
        output_dir,
        {
            f"B_a_{DATE_RANGE}/notes.txt": b"mine",
            f"mine_{DATE_RANGE}/notes.txt": b"mine",
        },
    )
    initial_mtimes = get_modification_times(output_dir)

    export.export_directory(
        spark,
        write_files(tmp_path / "second", {"2.csv": build_csv(reading("a", "5"))}),
        output_dir,
    )

    changed = {
        name
        for name, mtime in get_modification_times(output_dir).items()
        if mtime != initial_mtimes.pop(name)
    }
    assert changed == {
        f"B_a_{DATE_RANGE}/{name}" for name in ("B_a.csv", "B_a_units.csv", LOG_NAME)
    }
    assert initial_mtimes == {}
    assert_rows(
        build_export_inventory(spark, output_dir).select(
            "device", "file_name", "data_rows", "times_written"
        ),
        [("a", "2.csv", 1, 2), ("b", "1.csv", 1, 1)],
    )


def test_paused_run_resumes_without_rewriting_output(spark, tmp_path):
    rows = [(1, i, "B", f"m{i}", "2025-01-15", "kW", "1") for i in range(5)]
    batch = UploadBatch(table(spark, SCHEMAS["staged_rows"], rows))
    paused_run = ExportRun(spark, tmp_path, "january")
    export.plan_delivery(batch, paused_run)
    export.publish_delivery(batch, paused_run, pause_at=0.4)
    initial_mtimes = get_modification_times(tmp_path)
    assert (
        len(initial_mtimes),
        paused_run.pending().count(),
        paused_run.is_finished(),
    ) == (2 * 3, 3, False)

    run = export.export_delivery(batch, tmp_path, run_name="january")
    final_mtimes = get_modification_times(tmp_path)
    assert len(final_mtimes) == 5 * 3 and initial_mtimes.items() <= final_mtimes.items()

    export.export_delivery(batch, tmp_path, run_name="january")
    assert get_modification_times(tmp_path) == final_mtimes
    assert run.audit().count() == 5 * 4


def test_run_can_resume_after_partial_failure(spark, tmp_path):
    files = {
        f"{name}.csv": build_csv(reading(name, str(ord(name)))) for name in "bcdefgh"
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = write_files(
        tmp_path / "out", {f"B_e_{DATE_RANGE}": b"a file in the way of a folder"}
    )
    with pytest.raises(PythonException):
        export.export_directory(spark, input_dir, output_dir, run_name="january")
    expected = build_expected_csv_files([Upload(*file) for file in files.items()])
    assert read_output_files(output_dir, "*/*.csv").items() < expected.items()
    assert build_export_inventory(spark, output_dir).filter("device = 'e'").isEmpty()

    (output_dir / f"B_e_{DATE_RANGE}").unlink()
    write_files(input_dir, {"a.csv": build_csv(reading("b", "0"))})
    export.export_directory(spark, input_dir, output_dir, run_name="january")

    assert read_output_files(output_dir, "*/*.csv") == expected


def test_resume_skips_folders_completed_by_failed_task(spark, tmp_path):
    rows = [(1, i, "B", f"m{i}", "2025-01-15", "kW", "1") for i in range(60)]
    batch = UploadBatch(table(spark, SCHEMAS["staged_rows"], rows))
    run = ExportRun(spark, tmp_path)
    export.plan_delivery(batch, run)
    (last_folder,) = run.plan().selectExpr("max_by(folder, export_id)").first()
    write_files(tmp_path, {last_folder: b"a file in the way of a folder"})
    with pytest.raises(PythonException):
        export.publish_delivery(batch, run)
    initial_mtimes = get_modification_times(tmp_path)
    completed_folders = {
        folder for (folder,) in collect_rows(run.written().select("folder"))
    }

    (tmp_path / last_folder).unlink()
    export.export_delivery(batch, tmp_path, run_name=run.name)

    final_mtimes = get_modification_times(tmp_path)
    assert completed_folders and len(final_mtimes) == 60 * 3 and run.leftovers() == []
    assert all(
        final_mtimes[name] == initial_mtimes[name]
        for name in initial_mtimes
        if name.split("/")[0] in completed_folders
    )


def test_file_modified_before_resume_is_marked_failed(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {f"{name}.csv": build_csv(reading(name)) for name in "ab"}
    )
    export.export_directory(spark, input_dir, tmp_path, run_name="earlier")
    stopped_run = ExportRun(spark, tmp_path, "stopped")
    export.plan_delivery(
        read_uploads(filter_input_files(list_directory(spark, input_dir))), stopped_run
    )
    os.utime(input_dir / "b.csv", (10**9, 10**9))

    run = export.export_directory(spark, input_dir, tmp_path, run_name="stopped")

    status_df = run.status().select("file_name", "ok", "error_code")
    assert_rows(status_df, [("a.csv", True, None), ("b.csv", False, "INPUT_CHANGED")])
    totals = [("total", "", 2), ("successful", "", 1), ("failed", "", 1)]
    assert_rows(run.summary().drop("reason"), [*totals, ("failure", "b.csv", 1)])
    inventory_df = build_export_inventory(spark, tmp_path).select(
        "device", "run_name", "times_written"
    )
    assert_rows(inventory_df, [("a", "stopped", 2), ("b", "earlier", 1)])


def test_missing_input_on_resume_does_not_create_empty_export(spark, tmp_path):
    rows = [(i, 1, "B", f"m{i}", "2025-01-15", "kW", "1") for i in range(2)]
    staged_df = table(spark, SCHEMAS["staged_rows"], rows)
    run = ExportRun(spark, tmp_path)
    export.plan_delivery(UploadBatch(staged_df), run)

    export.publish_delivery(UploadBatch(staged_df.filter("file_id = 0")), run)

    assert len(read_output_files(tmp_path)) == 3
    assert_rows(run.pending().select("device"), [("m1",)])
    assert_rows(run.audit().select("folder").distinct(), [(f"B_m0_{DATE_RANGE}",)])


@pytest.mark.parametrize("large_export_bytes", [1, 1 << 20], ids=["in ranges", "whole"])
def test_retried_tasks_leave_no_partial_or_temporary_files(
    spark, tmp_path, monkeypatch, large_export_bytes
):
    original_move = storage.move

    def move_then_crash(source: str, target: str) -> None:
        original_move(source, target)
        if target.endswith("_units.csv") and TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    monkeypatch.setattr(storage, "move", move_then_crash)
    content = build_csv(
        *[reading(name, time=f"2025-01-1{day}") for name in "abc" for day in range(9)]
    )
    options = Options(large_export_bytes=large_export_bytes)

    export.export_directory(
        spark, write_files(tmp_path, {"a.csv": content}), options=options
    )

    assert read_output_files(tmp_path, "*/*.csv") == build_expected_csv_files(
        [Upload("a.csv", content)]
    )
    assert len(read_output_files(tmp_path)) == 3 * 3 and not list(
        tmp_path.rglob("scratch-*")
    )


def test_time_zone_shift_null_tokens_and_units_are_configurable(spark, tmp_path):
    overrides_df = table(
        spark, SCHEMAS["unit_overrides"], [(1, "flow", 'pints, "imperial"')]
    )
    options = Options(Clock("Asia/Kolkata", 0), ("", "?"), overrides_df)
    content = build_csv("NA,m,2025-01-15,flow,1", "NA,m,2025-01-16,flow,?")

    run = export.export_directory(
        spark, write_files(tmp_path, {"a.csv": content}), options=options
    )

    assert read_output_files(tmp_path, "*/*.csv") == {
        f"NA_m_{DATE_RANGE}/NA_m.csv": '"timestamp","flow"\n"2025-01-15 00:00:00+05:30","1"\n',
        f"NA_m_{DATE_RANGE}/NA_m_units.csv": (
            '"Device Id","Field Name","Units"\n"m","flow","pints, ""imperial"""\n'
        ),
    }
    assert run.audit().filter("severity = 'WARNING'").isEmpty()


def test_names_over_filesystem_limit_are_truncated_without_collisions(spark, tmp_path):
    rows = [(1, i, "B", "é" * 200 + str(i), "2025-01-15", "kW", "1") for i in range(2)]
    run = export.export_delivery(
        UploadBatch(table(spark, SCHEMAS["staged_rows"], rows)), tmp_path
    )
    assert_rows(run.shortened().select("device"), [(row[3],) for row in rows])
    assert_rows(
        build_export_inventory(spark, tmp_path).select("device"),
        [(row[3],) for row in rows],
    )


def test_export_table_uses_custom_column_mapping(spark, tmp_path):
    rows = [
        (7, "m", datetime(2025, 1, 15, 0, 0, 0, 500000), "kW", "1,000"),
        (7, "m", datetime(2025, 1, 15), "kW", "1"),
        (7, "m", datetime(2025, 1, 15), "kW", "2"),
        (7, "m", datetime(2025, 3, 9, 2, 30), "PF", "1"),
        (7, "m", datetime(2025, 1, 16), "PF", "inf"),
        (7, None, datetime(2025, 1, 16), "PF", "1"),
        (7, "untimed", datetime(2025, 11, 2, 1, 30), "kW", "1"),
    ]
    readings_df = table(
        spark,
        "`site.id` int, meter string, at timestamp_ntz, tag string, v string",
        rows,
    )

    run = export.export_table(
        readings_df, export.TableColumns("site.id", "meter", "at", "tag", "v"), tmp_path
    )

    written = read_output_files(tmp_path)
    assert len(written) == 3
    later_line = '"2025-01-15 00:15:00.500000-08:00","1000"\n'
    assert (
        written[f"7_m_{DATE_RANGE}/7_m.csv"] == build_expected_csv("1.5") + later_line
    )
    assert_rows(
        run.set_aside().select("reason"),
        zip(["NONEXISTENT_TIME", "INFINITE_VALUE", "MISSING_KEY"]),
    )
    with pytest.raises(InputError, match="lacks"):
        export.export_table(readings_df, export.TableColumns(), tmp_path)


def test_reading_truncated_export_raises_error(spark, tmp_path):
    write_files(
        tmp_path, {f"B_a_{DATE_RANGE}/B_a.csv": build_expected_csv("1")[:-2].encode()}
    )
    with pytest.raises(Exception, match="Unreadable export: B_a"):
        ExportTree(spark, tmp_path).sizes().collect()
