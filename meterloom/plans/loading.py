"""Load uploads or completed exports into long-format tables of corrected readings."""

import os

from pyspark.sql import functions as F

from meterloom.functions.clock import local_date
from meterloom.operators.samples import file_samples
from meterloom.operators.units import with_units
from meterloom.operators.validation import validate
from meterloom.options import DEFAULTS, Options
from meterloom.plans.gating import FILE_STATUS
from meterloom.sinks.store import Store, Table
from meterloom.sources.exports import ExportTree
from meterloom.sources.listing import filter_input_files, list_directory
from meterloom.sources.uploads import read_uploads
from meterloom.workspace import materialize, scratch_folder

READINGS = Table(
    "readings",
    "file_path string, building string, device string, point_name string, "
    "utc_time timestamp_ntz, local_date date, reading double, source_rows bigint, units string",
    partition_by="local_date",
)
REIMPORTED = Table(
    "reimported",
    "folder string, line_no bigint, point_name string, utc_time timestamp_ntz, reading double, "
    "units string",
)


def load_directory(
    directory: str | os.PathLike, store: Store, options: Options = DEFAULTS
) -> None:
    """Incrementally load a directory's valid files into ``READINGS`` and record each file's status.

    Files unchanged since the last load are not opened, so reloading a directory adds no rows.
    Modified files are read again. If the new version is valid, its samples replace the previous
    ones; otherwise the previous samples are kept and the file's status reports the error.
    """
    processed_files = store.read(FILE_STATUS).withColumnRenamed(
        "file_name", "file_path"
    )
    with scratch_folder(store.spark) as scratch:
        input_files = filter_input_files(
            list_directory(store.spark, directory, scratch)
        )
        pending_files = input_files.join(
            processed_files, ["file_path", "modified_at"], "left_anti"
        )
        manifest = materialize(pending_files, scratch)
        if manifest.isEmpty():
            return
        batch = read_uploads(manifest, options, scratch)
        status = materialize(validate(batch, options), scratch)
        valid_files = status.filter("ok").select(
            "file_id", F.col("file_name").alias("file_path")
        )
        samples = (
            file_samples(batch.rows, options)
            .join(valid_files, "file_id")
            .drop("file_id")
        )
        readings = with_units(samples, options.unit_overrides).withColumn(
            "local_date", local_date(F.col("utc_time"), options.clock.zone)
        )
        modified_files, dates = (
            valid_files.join(processed_files.filter("ok"), "file_path", "left_semi"),
            [],
        )
        if not modified_files.isEmpty():
            outdated = store.read(READINGS).join(
                modified_files, "file_path", "left_semi"
            )
            dates = READINGS.partitions_of(outdated)
            unchanged = store.read(READINGS, partitions=dates).join(
                valid_files, "file_path", "left_anti"
            )
            readings = readings.unionByName(unchanged)
        store.commit(
            {READINGS: readings, FILE_STATUS: status}, replacing={READINGS: dates}
        )


def load_exports(tree: ExportTree, store: Store, label: str | None = None) -> None:
    """Load wide exports as long-format readings, joined with each folder's own units file."""
    units = tree.units().select(
        "folder", F.col("field_name").alias("point_name"), "units"
    )
    with scratch_folder(store.spark) as scratch:
        # Materialize the units so the optimizer has reliable size statistics to plan the join.
        readings = tree.values().join(
            materialize(units, scratch), ["folder", "point_name"], "left"
        )
        store.commit({REIMPORTED: readings}, label)
