"""Command-line interface. Corrupt files are reported in the results; the exit status stays 0."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.clock import PACIFIC, Clock
from meterloom.model import InputError
from meterloom.operators.validation import summarize_run
from meterloom.options import Options
from meterloom.plans import export, gating, loading
from meterloom.plans.run import RECORDS_FOLDER, STATUS
from meterloom.reports import discover_reports
from meterloom.session import build_session
from meterloom.sinks.store import Store
from meterloom.sources.tables import SCHEMAS
from meterloom.streaming import inbox
from meterloom.streaming.runner import read_stream

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterloom", description="Prepare building telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--zone", default=PACIFIC.zone, help="time zone of the meters' clocks"
    )
    common_parser.add_argument(
        "--shift-minutes",
        type=int,
        default=PACIFIC.shift_minutes,
        help="added to every time",
    )
    common_parser.add_argument(
        "--unit",
        nargs=2,
        action="append",
        default=[],
        metavar=("POINT", "UNITS"),
        help="add a point to the catalog of units, or change it",
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        command = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("export", _run_export, common_parser)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "-i", "--input", nargs="+", help="files; later ones replace earlier output"
    )
    source_group.add_argument("-d", "--directory", help="a directory of files")
    command.add_argument(
        "-o", "--output", help="destination; by default the input's directory"
    )
    command.add_argument(
        "--run-name", help="repeat the name of an interrupted run to resume it"
    )

    for name, handler in (
        ("check", _run_check),
        ("load", _run_load),
        ("catch-up", _run_incremental_export),
    ):
        command = add_command(name, handler, common_parser)
        command.add_argument(
            "-d", "--directory", required=True, help="a directory of files"
        )
        command.add_argument(
            "-o", "--output", required=True, help="where the results are kept"
        )

    command = add_command("report", _run_report)
    command.add_argument(
        "name", choices=sorted(discover_reports()), metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "-t", "--tables", required=True, help="a folder of Parquet tables"
    )
    command.add_argument(
        "-o", "--output", help="a new Parquet folder; by default rows are shown"
    )
    return parser


def _build_options(spark: SparkSession, args: argparse.Namespace) -> Options:
    override_rows = [(index, *override) for index, override in enumerate(args.unit)]
    overrides = (
        spark.createDataFrame(override_rows, SCHEMAS["unit_overrides"])
        if override_rows
        else None
    )
    return Options(Clock(args.zone, args.shift_minutes), unit_overrides=overrides)


def _show_table(title: str, df: DataFrame) -> None:
    if not df.isEmpty():
        print(title)
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_outcomes(status: DataFrame, store: Store) -> None:
    totals_first_order = [F.col("file_name"), F.desc("entry")]
    _show_table("Files", summarize_run(status).orderBy(*totals_first_order))
    print(
        f"Up to {_MAX_DISPLAY_ROWS} rows of a table are shown. The whole tables are in {store.path}"
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one wide, time-corrected CSV per device, with a units file and a log."""
    if args.directory:
        export_fn = export.export_directory
        source = args.directory
    elif len(args.input) == 1:
        export_fn = export.export_file
        source = args.input[0]
    else:
        export_fn = export.export_files
        source = args.input
    options = _build_options(spark, args)
    run = export_fn(spark, source, args.output, options=options, run_name=args.run_name)
    _show_table("Refused paths", run.refused())
    _show_table(
        "Not written, as their input has changed",
        run.pending().select("folder", "file_name"),
    )
    _show_table(
        "Warnings",
        run.audit().filter("severity = 'WARNING'").select("folder", "message"),
    )
    _show_table("Folders whose names had to be cut", run.shortened())
    _show_outcomes(run.status(), run.records)
    for folder in run.leftovers():
        print(f"A sitting that was killed left {folder} behind; it is safe to delete")
    print(f"The exports of run {run.name} are in {run.destination}")


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate every file and write a status table, without exporting anything."""
    store = Store(spark, args.output)
    status = gating.validate_directory(
        args.directory, store, _build_options(spark, args)
    )
    _show_outcomes(status, store)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the files that have not been loaded yet to a long table of corrected readings."""
    store = Store(spark, args.output)
    loading.load_directory(args.directory, store, _build_options(spark, args))
    _show_outcomes(store.read(gating.FILE_STATUS), store)


def _run_incremental_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the files that have landed or changed since the last call; the newest file wins."""
    store = Store(spark, f"{args.output}/{RECORDS_FOLDER}")
    notifications_path = f"{store.path}/notices"
    inbox.publish_upload_notifications(spark, args.directory, notifications_path)
    notifications = read_stream(spark, notifications_path, inbox.NOTIFICATION_SCHEMA)
    options = _build_options(spark, args)
    inbox.start_exports(
        notifications, args.directory, args.output, options
    ).awaitTermination()
    _show_outcomes(store.read(STATUS), store)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named report over a folder of tables."""
    result = discover_reports()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)
