"""Inspect an upload directory without exporting it."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.naming import INPUT_FORMATS
from meterloom.model import RAW_COLUMNS
from meterloom.operators.cleaning import normalize_nulls, with_reading
from meterloom.operators.ordering import number_rows
from meterloom.operators.validation import missing_columns
from meterloom.options import DEFAULTS, Options
from meterloom.sinks.store import Store, Table
from meterloom.sources.listing import filter_input_files, list_directory, list_entries
from meterloom.sources.uploads import read_uploads

SKIPPED_FILES = Table("left_out", "file_path string, reason string")


def list_inputs(spark: SparkSession, directory: str | os.PathLike) -> DataFrame:
    """List the files that a run over the directory would process, with a 1-based ``file_order``."""
    files_df = filter_input_files(list_entries(spark, directory))
    metadata_df = files_df.select("file_path", "file_format", "size_bytes")
    return number_rows(metadata_df, ["file_path"], "file_order")


def scan_files(
    directory: str | os.PathLike,
    report_store: Store,
    formats: Sequence[str] = INPUT_FORMATS,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Read a directory's input files as raw text rows with ``file_path`` and ``row_no``.

    Files that are unreadable or missing a required column are skipped entirely and recorded in the
    ``SKIPPED_FILES`` table of ``report_store``.
    """
    manifest_df = filter_input_files(list_directory(report_store.spark, directory))
    batch = read_uploads(
        manifest_df.filter(F.col("file_format").isin(*formats)), options
    )
    header_error = F.concat(
        F.lit("The header lacks "), missing_columns(F.col("header_names"))
    )
    files_df = batch.files.select(
        "file_id",
        F.col("file_name").alias("file_path"),
        F.coalesce("read_error", header_error).alias("reason"),
    )
    report_store.commit({SKIPPED_FILES: files_df.filter(F.isnotnull("reason"))})
    rows_df = batch.rows.join(files_df.filter(F.isnull("reason")), "file_id")
    return rows_df.select("file_path", "row_no", *RAW_COLUMNS)


def scan_csv(
    directory: str | os.PathLike, report_store: Store, options: Options = DEFAULTS
) -> DataFrame:
    """Run ``scan_files`` on CSV only. Empty fields are null; tokens such as ``N/A`` stay text."""
    return scan_files(directory, report_store, ["csv"], options)


def scan_excel(
    directory: str | os.PathLike, report_store: Store, options: Options = DEFAULTS
) -> DataFrame:
    """Run ``scan_files`` on workbooks only, whose cells are typed.

    Null tokens become null, and the value is parsed into ``reading``, whether it was a numeric
    cell, a formula result or text such as ``4,300``.
    """
    rows_df = scan_files(directory, report_store, ["xlsx", "xls"], options)
    return with_reading(normalize_nulls(rows_df, tokens=options.null_tokens)).drop(
        "value_text"
    )
