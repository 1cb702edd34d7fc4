"""Tests for the command-line interface."""

from meterloom.cli import main
from tests.builders import build_csv, write_files
from tests.plain_export import read_output_files

FILES = {
    "good.csv": build_csv("B,m,2025-01-15,flow,1"),
    "bad.csv": build_csv("B,m,soon,kW,1"),
}


def test_export_applies_options_and_exits_zero_despite_failed_files(
    spark, tmp_path, capsys
):
    option_args = ["--zone", "UTC", "--shift-minutes", "0", "--unit", "flow", "liters"]
    assert main(["export", "-d", str(write_files(tmp_path, FILES)), *option_args]) == 0
    output_text = "".join(read_output_files(tmp_path).values())
    assert (
        '"2025-01-15 00:00:00+00:00","1"' in output_text
        and '"m","flow","liters"' in output_text
    )
    assert "BAD_TIMESTAMP: Row 1" in capsys.readouterr().out


def test_missing_input_exits_with_code_one(spark, tmp_path, capsys):
    assert main(["export", "-i", str(tmp_path / "absent.csv")]) == 1
    assert "Not a file" in capsys.readouterr().err


def test_check_writes_no_csv_files_and_catch_up_exports_them(spark, tmp_path):
    path_args = [
        "-d",
        str(write_files(tmp_path / "in", FILES)),
        "-o",
        str(tmp_path / "out"),
    ]
    for command, expected_csv_count in (("check", 0), ("catch-up", 2)):
        assert main([command, *path_args]) == 0
        assert len(read_output_files(tmp_path / "out", "*/*.csv")) == expected_csv_count


def test_report_writes_parquet(spark, sample_dir, tmp_path):
    assert (
        main(["report", "unit_catalog", "-t", sample_dir, "-o", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() >= 33
