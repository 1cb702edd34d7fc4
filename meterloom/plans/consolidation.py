"""Export feed and uploaded readings together, consolidating each meter's history in one folder."""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.learning.identities import apply_identities, match_identities
from meterloom.model import DEVICE_KEY, SERIES_KEY, UploadBatch
from meterloom.operators.samples import filter_usable_feed_rows, filter_usable_text_rows
from meterloom.operators.skew import broadcast_if_small
from meterloom.operators.timestamps import with_corrected_time
from meterloom.operators.validation import validate
from meterloom.options import DEFAULTS, Options
from meterloom.plans.export import TableColumns, export_table
from meterloom.plans.gating import FILE_STATUS
from meterloom.plans.run import ExportRun
from meterloom.sinks.store import Table
from meterloom.workspace import materialize, scratch_folder

LINKS = Table(
    "links",
    "building string, device string, earlier_building string, earlier_device string, "
    "linked_building string, linked_device string, evidence string, score double",
)
POOLED_DEVICES = Table("pooled", "building string, device string, source_rows bigint")


def export_by_identity(
    feed: DataFrame,
    batch: UploadBatch,
    device_registry: DataFrame,
    destination: str | os.PathLike,
    *,
    options: Options = DEFAULTS,
    run_name: str | None = None,
) -> ExportRun:
    """Export usable rows from the feed and from valid files under each device's earliest name.

    File status, identity links and per-device row counts are committed before the export starts,
    so a resumed run applies the same links.
    """
    run = ExportRun(feed.sparkSession, destination, run_name, options)

    def get_or_compute(table: Table, compute: Callable[[], DataFrame]) -> DataFrame:
        if not run.records.has(_commit_label(run, table)):
            run.records.commit({table: compute()}, _commit_label(run, table))
        return run.records.read(table, _commit_label(run, table))

    status = get_or_compute(FILE_STATUS, lambda: validate(batch, options))
    columns = [*SERIES_KEY, "wall_time", "reading"]
    feed_rows = filter_usable_feed_rows(feed).select(*columns)
    with scratch_folder(run.spark) as scratch:
        # Materialize once: parsing is expensive, and linking, planning and rendering all read these rows.
        parsed = filter_usable_text_rows(batch.rows, options).select(
            "file_id", *columns
        )
        uploaded_rows = materialize(parsed, scratch)
        links = get_or_compute(
            LINKS, lambda: match_identities(feed_rows, uploaded_rows, device_registry)
        )

        valid_file_ids = broadcast_if_small(status.filter("ok").select("file_id"))
        valid_rows = uploaded_rows.join(valid_file_ids, "file_id", "left_semi")
        corrected = with_corrected_time(
            feed_rows.union(valid_rows.select(*columns)), options.clock
        )
        combined = corrected.filter(F.col("clock_status") != "nonexistent").select(
            *columns
        )
        get_or_compute(
            POOLED_DEVICES,
            lambda: combined.groupBy(*DEVICE_KEY).agg(
                F.count("*").alias("source_rows")
            ),
        )
        return export_table(
            apply_identities(combined, links),
            TableColumns(),
            destination,
            source_name="feed and delivered files",
            options=options,
            run_name=run.name,
        )


def read_device_folders(run: ExportRun) -> DataFrame:
    """Return each source device with its ``source_rows``, exported name and output folder.

    The folder is null if the identity has no corrected timestamp, or if a folder name collision
    was resolved in favor of another identity.
    """
    devices, links = (
        run.records.read(table, _commit_label(run, table))
        for table in (POOLED_DEVICES, LINKS)
    )
    renamed = apply_identities(
        devices.withColumn("given", F.struct(*DEVICE_KEY)), links
    )
    device_folders = renamed.join(
        run.written().select(*DEVICE_KEY, "folder"), DEVICE_KEY, "left"
    )
    identity_columns = [F.col(name).alias(f"export_{name}") for name in DEVICE_KEY]
    return device_folders.select("given.*", "source_rows", *identity_columns, "folder")


def _commit_label(run: ExportRun, table: Table) -> str:
    return f"{run.name}.{table.name}"
