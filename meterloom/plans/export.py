"""Export jobs that write long-format telemetry to one folder per device and date range.

Each ``building_device_start_end`` folder contains a wide-format, time-corrected data CSV, a units
CSV and a log. Every job returns an ``ExportRun`` that reports its results. To resume an interrupted
job that was given a ``run_name``, call it again with the same name.
"""

import os
import posixpath
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom import storage
from meterloom.functions.cells import parse_number
from meterloom.functions.clock import parse_wall_time
from meterloom.model import FILE_DEVICE_KEY, FILE_SERIES_KEY, UploadBatch, InputError
from meterloom.operators import validation
from meterloom.operators.cleaning import complete_rows
from meterloom.operators.columns import with_computed
from meterloom.operators.samples import is_usable
from meterloom.operators.timestamps import with_corrected_time
from meterloom.options import DEFAULTS, Options
from meterloom.plans.run import (
    REJECTED_REQUESTS,
    REJECTED_ROWS,
    STATUS,
    WRITTEN_FOLDERS,
    ExportRun,
    plan_exports,
    with_start_month,
)
from meterloom.sinks.store import Store, Table
from meterloom.sources import listing
from meterloom.sources.uploads import read_uploads
from meterloom.workspace import materialize, scratch_folder

Path = str | os.PathLike


class TableColumns(NamedTuple):
    """Mapping from the five export input fields to the column names of a source table."""

    building: str = "building"
    device: str = "device"
    time: str = "wall_time"
    point: str = "point_name"
    value: str = "reading"


def export_directory(
    spark: SparkSession,
    directory: Path,
    destination: Path | None = None,
    *,
    options: Options = DEFAULTS,
    run_name: str | None = None,
) -> ExportRun:
    """Export a directory's top-level CSV files and workbooks in path order.

    ``destination`` defaults to the input directory.
    """
    run = ExportRun(spark, destination or directory, run_name, options)
    with scratch_folder(spark) as scratch:
        manifest = listing.filter_input_files(
            listing.list_directory(spark, directory, scratch)
        )
        if manifest.isEmpty():
            raise InputError(f"No CSV files or workbooks in {directory}")
        return export_manifest(manifest, run)


def export_file(
    spark: SparkSession,
    path: Path,
    destination: Path | None = None,
    *,
    options: Options = DEFAULTS,
    run_name: str | None = None,
) -> ExportRun:
    """Export a single file of any size. ``destination`` defaults to its parent directory.

    Raises ``InputError`` if the path is missing, is a directory or has an unsupported extension.
    """
    manifest = listing.filter_input_files(listing.list_file(spark, path))
    if manifest.isEmpty():
        raise InputError(f"Neither a CSV file nor a workbook: {path}")
    destination = destination or posixpath.dirname(storage.qualify_path(spark, path))
    return export_manifest(manifest, ExportRun(spark, destination, run_name, options))


def export_files(
    spark: SparkSession,
    paths: Sequence[Path] | DataFrame,
    destination: Path | None = None,
    *,
    root: Path | None = None,
    options: Options = DEFAULTS,
    run_name: str | None = None,
) -> ExportRun:
    """Export files in the given order, by default to the directory of the first accepted file.

    ``paths`` may be a DataFrame with ``request_id`` and ``file_path`` columns. If ``root`` is set,
    paths are relative to it and must not escape it. Invalid and duplicate entries are skipped and
    recorded as rejected.
    """
    requests = (
        paths if isinstance(paths, DataFrame) else _as_requests(spark, paths, root)
    )
    entries = listing.resolve_requested_paths(
        requests, root and storage.qualify_path(spark, root)
    )
    with scratch_folder(spark) as scratch:
        validated = materialize(listing.validate_requests(requests, entries), scratch)
        is_accepted = F.col("verdict") == "ACCEPTED"
        accepted = validated.filter(is_accepted).withColumnRenamed(
            "request_id", "file_id"
        )
        if destination is None:
            (first_uri,) = accepted.agg(F.min_by("uri", "file_id")).first()
            if first_uri is None:
                raise InputError(
                    "No destination was given, and the list has no input file"
                )
            destination = posixpath.dirname(first_uri)
        run = ExportRun(spark, destination, run_name, options)
        rejections = {REJECTED_REQUESTS: validated.filter(~is_accepted)}
        return export_manifest(
            listing.filter_input_files(accepted), run, reports=rejections
        )


def export_manifest(
    manifest: DataFrame,
    run: ExportRun,
    *,
    reports: Mapping[Table, DataFrame] | None = None,
    keep_newer: bool = False,
) -> ExportRun:
    """Read and export the files in a manifest. See ``plan_delivery`` for the keyword arguments."""
    if run.is_finished():
        return run
    if run.is_planned():
        # On resume, reuse the file IDs stored in the plan and read only the files still pending.
        join_keys = ["file_path", "modified_at"]
        pending_exports = run.pending().withColumnRenamed("file_name", "file_path")
        pending_files = pending_exports.select("file_id", *join_keys).distinct()
        manifest = manifest.drop("file_id").join(pending_files, join_keys)
    with scratch_folder(run.spark) as scratch:
        batch = read_uploads(manifest, run.options, scratch)
        plan_delivery(batch, run, reports=reports, keep_newer=keep_newer)
        publish_delivery(batch, run)
    return run


def export_delivery(
    batch: UploadBatch,
    destination: Path,
    *,
    options: Options = DEFAULTS,
    run_name: str | None = None,
) -> ExportRun:
    """Export files that have already been read into raw text rows, in ``file_id`` order."""
    run = ExportRun(batch.rows.sparkSession, destination, run_name, options)
    if not run.is_finished():
        plan_delivery(batch, run)
        publish_delivery(batch, run)
    return run


def plan_delivery(
    batch: UploadBatch,
    run: ExportRun,
    *,
    reports: Mapping[Table, DataFrame] | None = None,
    keep_newer: bool = False,
) -> None:
    """Validate an upload batch and commit the run's status table and plan, unless already planned.

    ``reports`` are additional tables to include in the same commit. With ``keep_newer``, a folder
    is skipped if a previous run wrote it from a newer file, comparing ``modified_at`` and then name.
    """
    if run.is_planned():
        return
    with scratch_folder(run.spark) as scratch:
        row_profiles = validation.profile_rows(batch.rows, run.options)
        series_profiles = materialize(
            validation.merge_profiles(row_profiles, FILE_SERIES_KEY), scratch
        )
        device_profiles = validation.merge_profiles(series_profiles, FILE_DEVICE_KEY)
        status = validation.build_file_status(device_profiles, batch.files)
        exports = plan_exports(series_profiles, status.filter("ok"), run.options)
        if keep_newer:
            exports = _drop_outdated_exports(materialize(exports, scratch), run.records)
        run.commit_plan(series_profiles, exports, {STATUS: status, **(reports or {})})


def publish_delivery(
    batch: UploadBatch, run: ExportRun, pause_at: float | None = None
) -> None:
    """Write the plan's pending folders, or only the fraction of them given by ``pause_at``."""
    rows = complete_rows(batch.rows, run.options.null_tokens)
    readings = rows.withColumn("reading", parse_number(F.col("value_text")))
    run.publish(readings, "time_text", pause_at)


def export_table(
    df: DataFrame,
    columns: TableColumns,
    destination: Path,
    *,
    order_column: str | None = None,
    source_name: str = "table",
    options: Options = DEFAULTS,
    run_name: str | None = None,
) -> ExportRun:
    """Export a table of readings whose time and value columns may be typed or strings.

    Unlike a file, a table never fails validation as a whole: unusable rows and rows with
    nonexistent wall times are rejected individually, and a device with no corrected timestamp gets
    no folder. The units file orders points by the integer ``order_column`` if given, else by name.
    """
    spark = df.sparkSession
    run = ExportRun(spark, destination, run_name, options)
    rows = with_corrected_time(_to_typed_rows(df, columns, order_column), options.clock)
    is_exportable = is_usable() & (F.col("clock_status") != "nonexistent")
    readings = rows.filter(is_exportable)
    if not run.is_planned():
        rejected = rows.filter(~is_exportable).withColumn(
            "reason", validation.feed_rejection_reason()
        )
        _plan_table(readings, rejected, source_name, run)
    if not run.is_finished():
        run.publish(readings, "wall_time")
    return run


def _plan_table(
    readings: DataFrame, rejected: DataFrame, source_name: str, run: ExportRun
) -> None:
    series_profiles = readings.groupBy(*FILE_SERIES_KEY).agg(
        F.count("*").alias("complete_rows"),
        F.min("row_no").alias("first_row"),
        F.min("utc_time").alias("first_time"),
        F.max("utc_time").alias("last_time"),
    )
    with scratch_folder(run.spark) as scratch:
        series_profiles = materialize(series_profiles, scratch)
        status = series_profiles.agg(
            F.lit(0).cast("long").alias("file_id"),
            F.lit(source_name).alias("file_name"),
            F.lit(None).cast("timestamp_ntz").alias("modified_at"),
            F.sum("complete_rows").alias("data_rows"),
            F.lit(True).alias("ok"),
        )
        exports = plan_exports(series_profiles, status, run.options)
        run.commit_plan(
            series_profiles, exports, {STATUS: status, REJECTED_ROWS: rejected}
        )


def _as_requests(
    spark: SparkSession, paths: Sequence[Path], root: Path | None
) -> DataFrame:
    stripped = [os.fspath(path or "").strip(" ") for path in paths]
    # Make paths absolute first so that different paths to the same file are detected as duplicates.
    file_paths = (
        stripped
        if root
        else [path and storage.qualify_path(spark, path) for path in stripped]
    )
    return spark.createDataFrame(
        list(enumerate(file_paths, 1)), "request_id bigint, file_path string"
    )


def _drop_outdated_exports(exports: DataFrame, store: Store) -> DataFrame:
    written = store.read(
        WRITTEN_FOLDERS,
        partitions=WRITTEN_FOLDERS.partitions_of(with_start_month(exports)),
    )
    file_version = F.struct("modified_at", "file_name")
    latest_versions = written.groupBy("folder").agg(F.max(file_version).alias("holder"))
    joined = exports.join(latest_versions, "folder", "left")
    return joined.filter(F.isnull("holder") | (file_version >= F.col("holder"))).drop(
        "holder"
    )


def _to_typed_rows(
    df: DataFrame, columns: TableColumns, order_column: str | None
) -> DataFrame:
    """Convert a table to typed rows under a single ``file_id``, keeping the raw time and value."""
    dtypes = dict(df.dtypes)
    missing = [
        name
        for name in (*columns, order_column)
        if name is not None and name not in dtypes
    ]
    if missing:
        raise InputError(f"The table lacks these columns: {', '.join(missing)}")
    if dtypes[columns.time] not in ("timestamp_ntz", "date", "string"):
        raise InputError(
            f"{columns.time} must hold wall times, not {dtypes[columns.time]}"
        )

    def quoted_col(name: str) -> Column:
        return F.col("`" + name.replace("`", "``") + "`")

    def parse_or_cast(
        name: str, parse: Callable[[Column], Column], data_type: str
    ) -> Column:
        return (
            parse(quoted_col(name))
            if dtypes[name] == "string"
            else quoted_col(name).cast(data_type)
        )

    rows = with_computed(
        df, "_time", parse_or_cast(columns.time, parse_wall_time, "timestamp_ntz")
    )
    return with_computed(
        rows, "_value", parse_or_cast(columns.value, parse_number, "double")
    ).select(
        F.lit(0).cast("long").alias("file_id"),
        (quoted_col(order_column) if order_column else F.lit(None))
        .cast("long")
        .alias("row_no"),
        quoted_col(columns.building).cast("string").alias("building"),
        quoted_col(columns.device).cast("string").alias("device"),
        quoted_col(columns.point).cast("string").alias("point_name"),
        quoted_col(columns.time).alias("given_time"),
        quoted_col(columns.value).alias("given_value"),
        F.col("_time").alias("wall_time"),
        F.col("_value").alias("reading"),
    )
