"""Validate uploaded files and report why each invalid file failed.

A single scan aggregates the rows into *profiles*: row counts, time ranges and the first row with
each type of error. Profiles merge using sum, min and max, so they support map-side aggregation and
roll up from series to devices to files regardless of file size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.cells import is_finite
from meterloom.functions.clock import has_utc_offset
from meterloom.model import (
    RAW_COLUMNS,
    DEVICE_KEY,
    FILE_DEVICE_KEY,
    REQUIRED_COLUMNS,
    SERIES_KEY,
    UploadBatch,
)
from meterloom.operators.cleaning import all_not_null, parse_rows
from meterloom.operators.timestamps import time_text_status
from meterloom.options import DEFAULTS, Options

STATUS_SCHEMA = (
    "file_id bigint, file_name string, modified_at timestamp_ntz, header_names array<string>, "
    "data_rows bigint, ok boolean, error_code string, missing_columns string, detail string"
)

# Row-level errors that fail the whole file, most severe first: (profile column, code, message).
_ROW_ERRORS = (
    ("bad_value_row", "NON_NUMERIC_VALUE", "the value is not a number"),
    ("bad_time_row", "BAD_TIMESTAMP", "the time is not ISO 8601"),
    ("zoned_time_row", "ZONED_TIMESTAMP", "the time already carries a zone"),
    ("skipped_time_row", "NONEXISTENT_TIME", "the clocks skipped this time"),
)
_DEVICE_ERROR = (
    "untimed_row",
    "NO_VALID_TIMESTAMP",
    "this device has no validly timed reading",
)


def profile_rows(rows: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Parse raw rows and add the per-row profile columns that ``merge_profiles`` aggregates."""
    is_complete = all_not_null(RAW_COLUMNS)
    row_no = F.col("row_no")
    time_status = F.col("time_status")
    is_nonexistent_time = is_complete & (F.col("clock_status") == "nonexistent")
    return (
        parse_rows(rows, options)
        .withColumn("time_status", F.when(is_complete, time_text_status()))
        .withColumns(
            {
                "source_rows": F.lit(1),
                "complete_rows": is_complete.cast("int"),
                "first_row": row_no,
                "first_time": F.when(is_complete, F.col("utc_time")),
                "last_time": F.when(is_complete, F.col("utc_time")),
                "bad_value_row": F.when(
                    F.isnotnull("value_text") & F.isnull("reading"), row_no
                ),
                "bad_time_row": F.when(time_status == "bad", row_no),
                "zoned_time_row": F.when(time_status == "zoned", row_no),
                "skipped_time_row": F.when(is_nonexistent_time, row_no),
            }
        )
    )


def merge_profiles(
    profiles: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate profiles by ``keys``, computing any ``extra_aggs`` in the same aggregation."""
    return profiles.groupBy(*keys).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("complete_rows").alias("complete_rows"),
        F.min("first_row").alias("first_row"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *[F.min(column).alias(column) for column, _, _ in _ROW_ERRORS],
        *extra_aggs,
    )


def _failure_when(condition: Column, code: str, detail: Column | str) -> Column:
    return F.when(
        condition, F.struct(F.lit(code).alias("code"), F.lit(detail).alias("detail"))
    )


def _validate_rows(device_profiles: DataFrame) -> DataFrame:
    untimed_row = F.when(
        all_not_null(DEVICE_KEY) & F.isnull("first_time"), F.col("first_row")
    )
    failures = [
        _failure_when(
            F.isnotnull(column), code, F.format_string(f"Row %d: {message}", column)
        )
        for column, code, message in (*_ROW_ERRORS, _DEVICE_ERROR)
    ]
    return merge_profiles(
        device_profiles, ["file_id"], F.min(untimed_row).alias("untimed_row")
    ).select("file_id", "source_rows", F.coalesce(*failures).alias("row_failure"))


def get_valid_file_ids(device_profiles: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file with no row errors, given profiles per file and device."""
    return (
        _validate_rows(device_profiles)
        .filter(F.isnull("row_failure"))
        .select("file_id")
    )


def missing_columns(header_names: Column) -> Column:
    """Return the required columns missing from a header, comma-separated, or null if none are."""
    required = F.lit(list(REQUIRED_COLUMNS))
    missing = F.coalesce(F.array_except(required, header_names), required)
    return F.nullif(F.array_join(missing, ", "), F.lit(""))


def build_file_status(
    device_profiles: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Build one ``STATUS_SCHEMA`` row per file, reporting its first failed check, if any.

    ``device_profiles`` holds profiles per file and device. See ``UploadBatch`` for ``files``.
    """
    validated = _validate_rows(device_profiles)
    if files is not None:
        validated = files.join(validated, "file_id", "left")
    defaults = {
        "file_name": F.format_string("file %d", "file_id"),
        "modified_at": F.lit(None).cast("timestamp_ntz"),
        "header_names": F.lit(list(REQUIRED_COLUMNS)),
        "read_error": F.lit(None).cast("string"),
    }
    header = F.col("header_names")
    missing = F.col("missing_columns")
    missing_message = F.concat(F.lit("The header lacks "), missing)
    failure = F.coalesce(
        _failure_when(F.isnotnull("read_error"), "PARSE_ERROR", F.col("read_error")),
        _failure_when(
            header.isNull() | (F.size(header) == 0),
            "EMPTY_INPUT",
            "The file has no header",
        ),
        _failure_when(missing.isNotNull(), "MISSING_COLUMNS", missing_message),
        _failure_when(F.isnull("source_rows"), "EMPTY_INPUT", "The file has no rows"),
        F.col("row_failure"),
    )
    return (
        validated.withColumns(
            {name: defaults[name] for name in defaults if name not in validated.columns}
        )
        .withColumn("missing_columns", missing_columns(header))
        .withColumn("failure", failure)
        .select(
            "file_id",
            "file_name",
            "modified_at",
            "header_names",
            F.coalesce("source_rows", F.lit(0)).alias("data_rows"),
            F.isnull("failure").alias("ok"),
            F.col("failure.code").alias("error_code"),
            F.when(F.col("failure.code") == "MISSING_COLUMNS", missing).alias(
                "missing_columns"
            ),
            F.col("failure.detail").alias("detail"),
        )
    )


def validate(batch: UploadBatch, options: Options = DEFAULTS) -> DataFrame:
    """Validate each file in an upload batch independently and return the status table."""
    device_profiles = merge_profiles(profile_rows(batch.rows, options), FILE_DEVICE_KEY)
    return build_file_status(device_profiles, batch.files)


def summarize_run(status: DataFrame) -> DataFrame:
    """Summarize a status table as total, successful and failed counts, plus one row per failure."""
    totals = status.agg(
        F.count("*").alias("total"),
        F.count_if("ok").alias("successful"),
        F.count_if(~F.col("ok")).alias("failed"),
    ).unpivot([], ["total", "successful", "failed"], "entry", "files")
    failures = status.filter(~F.col("ok")).select(
        F.lit("failure").alias("entry"),
        "file_name",
        F.lit(1).cast("long").alias("files"),
        F.concat_ws(": ", "error_code", "detail").alias("reason"),
    )
    return failures.unionByName(
        totals.withColumn("file_name", F.lit("")), allowMissingColumns=True
    )


def rejection_reason() -> Column:
    """Return the row-level rejection reason, or null for a valid row. Use after ``parse_rows``."""
    timestamp_error = F.when(
        has_utc_offset(F.col("time_text")), "ZONED_TIMESTAMP"
    ).otherwise("BAD_TIMESTAMP")
    return (
        F.when(~all_not_null([*SERIES_KEY, "time_text"]), "MISSING_KEY")
        .when(F.isnull("value_text"), "MISSING_VALUE")
        .when(F.isnull("reading"), "NON_NUMERIC_VALUE")
        .when(~is_finite(F.col("reading")), "INFINITE_VALUE")
        .when(F.isnull("wall_time"), timestamp_error)
        .otherwise(_clock_rejection_reason())
    )


def feed_rejection_reason() -> Column:
    """Return a typed row's rejection reason, or null if valid. Use after ``with_corrected_time``."""
    return (
        F.when(~all_not_null([*SERIES_KEY, "wall_time"]), "MISSING_KEY")
        .when(F.isnull("reading") | F.isnan("reading"), "MISSING_VALUE")
        .when(~is_finite(F.col("reading")), "INFINITE_VALUE")
        .otherwise(_clock_rejection_reason())
    )


def _clock_rejection_reason() -> Column:
    status = F.col("clock_status")
    return F.when(status == "nonexistent", "NONEXISTENT_TIME").when(
        status == "ambiguous", "AMBIGUOUS_TIME"
    )
