"""Quarantine invalid files or rows before they reach downstream jobs. No rows are dropped."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.model import RAW_COLUMNS, FILE_DEVICE_KEY, UploadBatch
from meterloom.operators.cleaning import parse_rows
from meterloom.operators.validation import (
    STATUS_SCHEMA,
    build_file_status,
    merge_profiles,
    rejection_reason,
    profile_rows,
    validate,
)
from meterloom.options import DEFAULTS, Options
from meterloom.sinks.store import Store, Table
from meterloom.sources.listing import filter_input_files, list_directory
from meterloom.sources.tables import SCHEMAS
from meterloom.sources.uploads import decode_uploads, describe_files
from meterloom.workspace import materialize, scratch_folder

FILE_STATUS = Table("file_status", STATUS_SCHEMA)
PASSED_FILES = Table("passed_files", SCHEMAS["staged_rows"])
QUARANTINED_FILES = Table(
    "quarantined_files", f"{SCHEMAS['staged_rows']}, error_code string"
)

CLEAN_ROWS = Table(
    "clean_rows",
    "file_id bigint, row_no bigint, building string, device string, point_name string, "
    "utc_time timestamp_ntz, reading double",
)
QUARANTINED_ROWS = Table("quarantined_rows", f"{SCHEMAS['staged_rows']}, reason string")


def validate_directory(
    directory: str | os.PathLike, store: Store, options: Options = DEFAULTS
) -> DataFrame:
    """Append each input file's status to ``FILE_STATUS`` and return the appended rows.

    Rows are aggregated into profiles in the tasks that read them, so the raw data is not persisted.
    """
    with scratch_folder(store.spark) as scratch:
        manifest = filter_input_files(list_directory(store.spark, directory, scratch))
        decoded = decode_uploads(manifest, options).withColumn(
            "is_data", F.col("row_no") > 0
        )
        keys = [*FILE_DEVICE_KEY, "is_data", "header_names", "read_error"]
        profiles = materialize(
            merge_profiles(profile_rows(decoded, options), keys), scratch
        )
        status = build_file_status(
            profiles.filter("is_data"), describe_files(manifest, profiles)
        )
        return store.read(FILE_STATUS, store.commit({FILE_STATUS: status}))


def validate_and_route_files(
    batch: UploadBatch,
    store: Store,
    label: str | None = None,
    options: Options = DEFAULTS,
) -> None:
    """Record each file's status and route its rows to ``PASSED_FILES`` or ``QUARANTINED_FILES``."""
    with scratch_folder(store.spark) as scratch:
        status = materialize(validate(batch, options), scratch)
        validated = batch.rows.join(
            status.select("file_id", "ok", "error_code"), "file_id"
        )
        tables = {
            FILE_STATUS: status,
            PASSED_FILES: validated.filter("ok"),
            QUARANTINED_FILES: validated.filter(~F.col("ok")),
        }
        store.commit(tables, label)


def validate_and_route_rows(
    rows: DataFrame, store: Store, label: str | None = None, options: Options = DEFAULTS
) -> None:
    """Store valid rows parsed and time-corrected; quarantine the rest in raw form with a reason."""
    validated = parse_rows(
        rows.withColumn("raw", F.struct(*RAW_COLUMNS)), options
    ).withColumn("reason", rejection_reason())
    rejected = validated.filter(F.isnotnull("reason")).select(
        "file_id", "row_no", "raw.*", "reason"
    )
    store.commit(
        {CLEAN_ROWS: validated.filter(F.isnull("reason")), QUARANTINED_ROWS: rejected},
        label,
    )
