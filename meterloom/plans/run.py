"""Plan an export run, write its folders and persist its run records.

A run validates all input and commits its plan before writing the first folder, so a corrupt file
changes nothing. When restarted under the same name, it reloads that plan and writes only the
folders that have no receipt (completion marker). Final reports are based on receipts, not the plan.
"""

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom import storage
from meterloom.functions.naming import is_truncated
from meterloom.model import DEVICE_KEY, FILE_DEVICE_KEY, FILE_SERIES_KEY
from meterloom.operators import layout, rendering
from meterloom.operators.cleaning import drop_null_keys
from meterloom.operators.skew import prepare_for_skew_join
from meterloom.operators.units import with_units
from meterloom.operators.validation import STATUS_SCHEMA, summarize_run
from meterloom.options import DEFAULTS, MEBIBYTE, Options
from meterloom.sinks.folders import read_receipts, write_folders, write_parts
from meterloom.sinks.store import Store, Table
from meterloom.sources.exports import ExportTree
from meterloom.workspace import materialize, scratch_folder

RECORDS_FOLDER = "run_records"
# Size tasks by row count: readings compress so well that shuffle bytes underestimate the work.
_ROWS_PER_TASK = 500_000
_ROWS_PER_FOLDER = 500
# Broadcast the headers of large exports up to this size, including a fixed overhead per name.
_MAX_BROADCAST_BYTES = 32 * MEBIBYTE
_ENTRY_BYTES = 64

STATUS = Table("status", STATUS_SCHEMA)
PLAN = Table(
    "plan",
    "run_name string, export_id bigint, folder string, stem string, file_id bigint, "
    "file_name string, modified_at timestamp_ntz, building string, device string, "
    "start_date date, end_date date, complete_rows bigint, "
    "points array<struct<first_row: bigint, point_name: string, units: string, exported: boolean>>",
)
# File/device pairs that are too large for one task, whether or not they were selected for export.
LARGE_EXPORTS = Table(
    "bulky", "file_id bigint, building string, device string, name_bytes bigint"
)
WRITTEN_FOLDERS = Table(
    "written",
    "run_name string, folder string, file_id bigint, file_name string, modified_at timestamp_ntz, "
    "building string, device string, written_at timestamp_ntz, start_month date",
    partition_by="start_month",
)
CHANGED_FILES = Table("changed", "file_id bigint, unwritten bigint")
AUDIT = Table(
    "audit", "run_name string, folder string, seq int, severity string, message string"
)
SUMMARY = Table(
    "summary", "entry string, file_name string, files bigint, reason string"
)
REJECTED_REQUESTS = Table(
    "refused", "request_id bigint, file_path string, verdict string"
)
REJECTED_ROWS = Table(
    "set_aside",
    "row_no bigint, building string, device string, point_name string, given_time string, "
    "given_value string, reason string",
)
RECORD_TABLES = (
    STATUS,
    PLAN,
    LARGE_EXPORTS,
    WRITTEN_FOLDERS,
    CHANGED_FILES,
    AUDIT,
    SUMMARY,
    REJECTED_REQUESTS,
    REJECTED_ROWS,
)


def plan_exports(
    series: DataFrame, sources: DataFrame, options: Options = DEFAULTS
) -> DataFrame:
    """Return the latest export for each folder, with its points and their units.

    ``series`` holds profiles per file and series; ``sources`` has the ``file_id``, ``file_name``
    and ``modified_at`` of the files to export.
    """
    devices = (
        with_units(drop_null_keys(series), options.unit_overrides)
        .groupBy(*FILE_DEVICE_KEY)
        .agg(
            F.sum("complete_rows").alias("complete_rows"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            layout.collect_points(),
        )
        .filter(F.isnotnull("first_time"))
        .join(
            prepare_for_skew_join(
                sources.select("file_id", "file_name", "modified_at")
            ),
            "file_id",
        )
    )
    return layout.latest_exports(layout.with_folder(devices, options.clock))


def with_start_month(exports: DataFrame) -> DataFrame:
    """Add the ``WRITTEN_FOLDERS`` partition column, which is constant for a given folder name."""
    return exports.withColumn("start_month", F.trunc("start_date", "month"))


def build_export_inventory(
    spark: SparkSession, destination: str | os.PathLike
) -> DataFrame:
    """List every export folder in a destination with the size and source of its data file.

    Sizes are read back from the files. The source comes from the latest run that wrote the
    folder, and ``times_written`` counts the runs that wrote it.
    """
    records = Store(
        spark, f"{storage.qualify_path(spark, destination)}/{RECORDS_FOLDER}"
    )
    written = records.read(WRITTEN_FOLDERS)
    for name in storage.names(f"{records.path}/receipts"):
        run = ExportRun(spark, destination, name.removeprefix("run-"))
        if not run.is_finished():
            written = written.union(run.written().select(*written.columns))
    source = F.max_by(
        F.struct("run_name", "file_name", *FILE_DEVICE_KEY), "written_at"
    ).alias("source")
    sources = written.groupBy("folder").agg(source, F.count("*").alias("times_written"))
    sizes = ExportTree(spark, destination).sizes()
    return sizes.join(
        sources.select("folder", "source.*", "times_written"), "folder", "left"
    )


class ExportRun:
    """A named export run whose tables are stored under the destination's ``run_records``."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str | os.PathLike,
        name: str | None = None,
        options: Options = DEFAULTS,
    ):
        self.spark = spark
        self.destination = storage.qualify_path(spark, destination)
        self.name = name or uuid.uuid4().hex
        self.options = options
        self.records = Store(spark, f"{self.destination}/{RECORDS_FOLDER}")
        self._planned_label = f"{self.name}.planned"
        self._finished_label = f"{self.name}.finished"
        self._receipts = f"{self.records.path}/receipts/run-{self.name}"
        self._staging = f"{self.records.path}/staging/run-{self.name}"

    def is_planned(self) -> bool:
        """Return whether the input has been validated and the plan committed."""
        return self.records.has(self._planned_label)

    def is_finished(self) -> bool:
        """Return whether every planned folder has been written or its file reported as failed."""
        return self.records.has(self._finished_label)

    def status(self) -> DataFrame:
        """Return the status of every input file.

        A file modified or deleted before all its folders were written is marked ``INPUT_CHANGED``.
        """
        return self._status_with(self.records.read(CHANGED_FILES, self._finished_label))

    def summary(self) -> DataFrame:
        """Return file success and failure counts with reasons; empty until the run has finished."""
        return self.records.read(SUMMARY, self._finished_label)

    def refused(self) -> DataFrame:
        """Return the requested paths that were not read, with their rejection reasons."""
        return self.records.read(REJECTED_REQUESTS, self._planned_label)

    def set_aside(self) -> DataFrame:
        """Return the input table rows that could not be exported, with their rejection reasons."""
        return self.records.read(REJECTED_ROWS, self._planned_label)

    def plan(self) -> DataFrame:
        """Return the export plan, with one row per output folder."""
        return self.records.read(PLAN, self._planned_label)

    def written(self) -> DataFrame:
        """Return the planned exports that have a receipt, with their ``written_at`` timestamps."""
        return self._progress().filter(F.isnotnull("written_at"))

    def pending(self) -> DataFrame:
        """Return the planned exports that have not been written.

        In a finished run, these are the exports whose input file changed while the run was stopped.
        """
        return self._progress().filter(F.isnull("written_at"))

    def shortened(self) -> DataFrame:
        """Return the folder names truncated to fit file system limits, with full device names."""
        return (
            self.plan()
            .filter(is_truncated(F.col("stem")))
            .select("folder", *DEVICE_KEY)
        )

    def leftovers(self) -> list[str]:
        """List the staging folders orphaned by killed attempts. They are no longer read."""
        return [f"{self._staging}/{name}" for name in storage.names(self._staging)]

    def audit(self) -> DataFrame:
        """Return the log messages for all folders; empty until the run has finished."""
        return self.records.read(AUDIT, self._finished_label)

    def commit_plan(
        self, series: DataFrame, exports: DataFrame, reports: Mapping[Table, DataFrame]
    ) -> None:
        """Commit the ``plan_exports`` result for ``series`` together with the input reports."""
        plan = exports.withColumns(
            {"run_name": F.lit(self.name), "export_id": F.monotonically_increasing_id()}
        )
        device_sizes = (
            drop_null_keys(series)
            .groupBy(*FILE_DEVICE_KEY)
            .agg(
                rendering.data_bytes_bound().alias("data_bytes"),
                F.sum(
                    F.octet_length(F.concat_ws("", *FILE_SERIES_KEY)) + _ENTRY_BYTES
                ).alias("name_bytes"),
            )
        )
        large_exports = device_sizes.filter(
            F.col("data_bytes") > self.options.large_export_bytes
        )
        self.records.commit(
            {PLAN: plan, LARGE_EXPORTS: large_exports, **reports}, self._planned_label
        )

    def publish(
        self, readings: DataFrame, line_key: str, pause_at: float | None = None
    ) -> None:
        """Write the pending folders from ``readings``, then the audit table and the summary.

        ``readings`` has the file and series keys, ``line_key`` and ``reading``. If ``pause_at`` is
        set, the run stops unfinished after writing roughly that fraction of the pending folders.
        """
        with scratch_folder(self.spark, self._staging) as staging:
            pending = self._progress(staging).filter(F.isnull("written_at"))
            if pause_at is not None:
                (cutoff_id,) = pending.agg(
                    F.percentile_approx("export_id", pause_at)
                ).first()
                pending = pending.filter(F.col("export_id") <= cutoff_id)
            storage.make_folder(self._receipts)
            self._write(readings, pending, line_key, staging)
            if pause_at is None:
                self._finish(self._progress(staging))

    def _progress(self, within: str | None = None) -> DataFrame:
        plan = with_start_month(self.plan())
        if not storage.exists(self._receipts):
            return plan.withColumn("written_at", F.lit(None).cast("timestamp_ntz"))
        return plan.join(
            read_receipts(self.spark, self._receipts, within), "export_id", "left"
        )

    def _finish(self, progress: DataFrame) -> None:
        written = progress.filter(F.isnotnull("written_at"))
        pending_by_file = progress.filter(F.isnull("written_at")).groupBy("file_id")
        changed_files = pending_by_file.agg(F.count("*").alias("unwritten"))
        final_tables = {
            WRITTEN_FOLDERS: written,
            CHANGED_FILES: changed_files,
            AUDIT: written.select(
                "run_name", "folder", F.inline(rendering.log_messages())
            ),
            SUMMARY: summarize_run(self._status_with(changed_files)),
        }
        self.records.commit(final_tables, self._finished_label)

    def _status_with(self, changed_files: DataFrame) -> DataFrame:
        status = self.records.read(STATUS, self._planned_label)
        is_unchanged = F.isnull("unwritten")
        detail = F.format_string(
            "It changed with %d of its folders still unwritten", "unwritten"
        )
        updates = {
            "ok": F.col("ok") & is_unchanged,
            "error_code": F.when(is_unchanged, F.col("error_code")).otherwise(
                "INPUT_CHANGED"
            ),
            "detail": F.when(is_unchanged, F.col("detail")).otherwise(detail),
        }
        return (
            status.join(changed_files, "file_id", "left")
            .withColumns(updates)
            .drop("unwritten")
        )

    def _write(
        self, readings: DataFrame, exports: DataFrame, line_key: str, staging: str
    ) -> None:
        readings = readings.select(*FILE_SERIES_KEY, line_key, "reading")
        large_exports = self.records.read(LARGE_EXPORTS, self._planned_label)
        status = self.records.read(STATUS, self._planned_label)
        num_folders, num_rows, name_bytes = (
            exports.select("export_id")
            .unionByName(status.select("data_rows"), allowMissingColumns=True)
            .unionByName(large_exports.select("name_bytes"), allowMissingColumns=True)
            .agg(F.count("export_id"), F.sum("data_rows"), F.sum("name_bytes"))
            .first()
        )
        if not num_folders:
            return
        estimated_cost = num_rows + num_folders * _ROWS_PER_FOLDER
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, estimated_cost // _ROWS_PER_TASK
        )
        if name_bytes:
            join_hint = "broadcast" if name_bytes <= _MAX_BROADCAST_BYTES else "merge"
            large_keys = large_exports.select(*FILE_DEVICE_KEY).hint(join_hint)
            large_inputs = [
                df.join(large_keys, FILE_DEVICE_KEY, "left_semi")
                for df in (readings, exports)
            ]
            rendered = self._render_in_ranges(
                *large_inputs, join_hint, line_key, num_partitions, staging
            )
            write_folders(rendered, self.destination, staging, self._receipts)
            readings = readings.join(large_keys, FILE_DEVICE_KEY, "left_anti")
            exports = exports.join(large_keys, FILE_DEVICE_KEY, "left_anti")
        rendered = self._render_whole(readings, exports, line_key, num_partitions)
        write_folders(rendered, self.destination, staging, self._receipts)

    def _render_whole(
        self, readings: DataFrame, plan: DataFrame, line_key: str, num_partitions: int
    ) -> DataFrame:
        """Render exports that fit in one task, using one shuffle and a co-partitioned header join."""
        metadata = rendering.build_folder_metadata(plan).drop("export_id")
        combined = readings.unionByName(metadata, allowMissingColumns=True)
        fields = rendering.average_fields(
            combined.repartition(num_partitions, *FILE_DEVICE_KEY)
        )
        headers = (
            rendering.select_headers(plan)
            .repartition(num_partitions, *FILE_DEVICE_KEY)
            .hint("shuffle_hash")
        )
        positioned_fields = rendering.with_field_positions(fields, headers)
        return rendering.render_fields(positioned_fields, line_key, self.options.clock)

    def _render_in_ranges(
        self,
        readings: DataFrame,
        plan: DataFrame,
        join_hint: str,
        line_key: str,
        num_partitions: int,
        staging: str,
    ) -> DataFrame:
        """Average, sort and render large exports in parallel, range-partitioned by line.

        Each export has a single data file, so its parts are then streamed into it in order.
        """
        headers = rendering.select_headers(plan).hint(join_hint)
        positioned_fields = rendering.with_field_positions(
            rendering.average_fields(readings), headers
        )
        fields = positioned_fields.repartitionByRange(
            num_partitions, "export_id", line_key
        )
        parts = write_parts(
            rendering.render_fields(fields, line_key, self.options.clock), staging
        )
        exports = plan.join(materialize(parts, staging), "export_id")
        metadata = rendering.build_folder_metadata(exports, F.col("parts")).withColumn(
            "text", F.lit("")
        )
        return metadata.repartition(self.spark.sparkContext.defaultParallelism)
