"""Entry points that run the batch jobs on a directory of input tables.

Each job writes to a new path in the shared directory, then reads back and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.model import UploadBatch
from meterloom.operators.samples import feed_samples
from meterloom.operators.validation import missing_columns
from meterloom.plans import consolidation, export, gating, history, loading
from meterloom.plans.run import ExportRun, build_export_inventory
from meterloom.sinks.store import Store
from meterloom.sinks.upsert import WEEK_COLUMN
from meterloom.sources.exports import ExportTree
from meterloom.sources.tables import read_table
from meterloom.workspace import new_path

SECOND_DELIVERY_FROM = "2025-01-16"
BAD_DELIVERY_DATES = ("2025-01-11", "2025-01-17")


def _staged_delivery(
    spark: SparkSession, data_dir: str, files: DataFrame | None = None
) -> UploadBatch:
    """Build a batch of all staged files, or only ``files``, for validation without header checks."""
    file_names = None if files is None else files.select("file_id", "file_name")
    return UploadBatch(read_table(spark, data_dir, "staged_rows"), file_names)


def export_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed feed per device and return a profile of each data line written."""
    run = export.export_table(
        read_table(spark, data_dir, "meter_feed"),
        export.TableColumns(),
        new_path(spark, "exports"),
        order_column="reading_id",
        source_name="meter_feed",
    )
    return ExportTree(spark, run.destination).line_profiles()


def export_under_earlier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed and staged files together, with one folder per meter across renames."""
    run = consolidation.export_by_identity(
        read_table(spark, data_dir, "meter_feed"),
        _staged_delivery(spark, data_dir),
        read_table(spark, data_dir, "devices"),
        new_path(spark, "exports"),
    )
    devices = consolidation.read_device_folders(run)
    devices_with_sizes = devices.join(
        ExportTree(spark, run.destination).sizes(), "folder", "left"
    )
    return devices_with_sizes.select(*devices.columns, "data_rows", "filled")


def export_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged files and return the audit table of log messages from all folders."""
    batch = _staged_delivery(
        spark, data_dir, read_table(spark, data_dir, "staged_files")
    )
    return (
        export.export_delivery(batch, new_path(spark, "exports"))
        .audit()
        .drop("run_name")
    )


def export_rerun_overwrite(
    spark: SparkSession, data_dir: str, second_batch_start: str = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Export two batches to one destination and report each folder as kept, created or replaced."""
    destination = new_path(spark, "exports")
    files = read_table(spark, data_dir, "staged_files")
    is_second_batch = F.col("received_at") >= F.lit(second_batch_start).cast(
        "timestamp_ntz"
    )
    for run_name, batch_filter in (
        ("first", ~is_second_batch),
        ("second", is_second_batch),
    ):
        batch = _staged_delivery(spark, data_dir, files.filter(batch_filter))
        export.export_delivery(batch, destination, run_name=run_name)
    outcome = (
        F.when(F.col("times_written") > 1, "replaced")
        .when(F.col("run_name") == "first", "kept")
        .otherwise("created")
    )
    folders = build_export_inventory(spark, destination)
    return folders.select("folder", "file_id", "data_rows", outcome.alias("outcome"))


def export_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged files, pausing halfway and then resuming from the saved run state."""
    batch = _staged_delivery(spark, data_dir)
    paused_run = ExportRun(spark, new_path(spark, "exports"))
    export.plan_delivery(batch, paused_run)
    export.publish_delivery(batch, paused_run, pause_at=0.5)

    run = export.export_delivery(
        batch, paused_run.destination, run_name=paused_run.name
    )
    return build_export_inventory(spark, run.destination).select(
        "folder", "file_id", "data_rows", "filled"
    )


def reimport_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and re-import the staged files, returning summary statistics per folder and point."""
    run = export.export_delivery(
        _staged_delivery(spark, data_dir), new_path(spark, "exports")
    )
    store = Store(spark, new_path(spark, "reimport"))
    loading.load_exports(ExportTree(spark, run.destination), store)
    by_point = store.read(loading.REIMPORTED).groupBy("folder", "point_name", "units")
    return by_point.agg(
        F.count("*").alias("readings"),
        F.count_if(F.isnull("utc_time")).alias("untimed"),
        F.min("utc_time").alias("first_time"),
        F.max("utc_time").alias("last_time"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )


def validate_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the headers and rows of the staged files and return the status table."""
    store = Store(spark, new_path(spark, "gate"))
    rows, files = (
        read_table(spark, data_dir, name) for name in ("staged_rows", "staged_files")
    )
    gating.validate_and_route_files(UploadBatch(rows, files), store)
    missing = missing_columns(F.col("header_names")).alias("missing_columns")
    return store.read(gating.FILE_STATUS).select(
        "file_id", "data_rows", missing, "error_code"
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid staged rows and return the quarantined rows with their rejection reasons."""
    store = Store(spark, new_path(spark, "salvage"))
    gating.validate_and_route_rows(read_table(spark, data_dir, "staged_rows"), store)
    quarantined = store.read(gating.QUARANTINED_ROWS)
    return quarantined.select("file_id", "row_no", "reason", "time_text", "value_text")


def _build_merged_history(spark: SparkSession, data_dir: str) -> Store:
    store = Store(spark, new_path(spark, "history"))
    history.initialize_history(
        feed_samples(read_table(spark, data_dir, "meter_feed")), store
    )
    history.upsert_files(_staged_delivery(spark, data_dir), store)
    return store


def upsert_file_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged files into the feed's sample history and return the result."""
    return (
        _build_merged_history(spark, data_dir).read(history.HISTORY).drop(WEEK_COLUMN)
    )


def withdraw_delivery(
    spark: SparkSession, data_dir: str, date_range: tuple[str, str] = BAD_DELIVERY_DATES
) -> DataFrame:
    """Roll back files received in ``date_range``; return each removed value and its replacement."""
    store = _build_merged_history(spark, data_dir)
    files = read_table(spark, data_dir, "staged_files")
    history.roll_back_files(
        files.filter(F.col("received_at").cast("date").between(*date_range)), store
    )
    return history.read_withdrawals(store)
