"""Read a manifest of CSV files and workbooks into an ``UploadBatch`` of text rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.model import RAW_COLUMNS, REQUIRED_COLUMNS, UploadBatch
from meterloom.options import DEFAULTS, Options
from meterloom.sources.csv_files import read_records, with_named_fields
from meterloom.sources.workbooks import read_workbooks
from meterloom.workspace import materialize


def decode_uploads(manifest_df: DataFrame, options: Options = DEFAULTS) -> DataFrame:
    """Decode files into text rows, headers and read errors, choosing the reader by extension.

    Data rows have ``row_no`` above 0; row 0 holds the file's ``header_names``. An unreadable file
    does not fail the job: it gets a ``read_error``, and callers must ignore its rows.
    """
    is_csv = F.col("file_format") == "csv"
    records_df = read_records(
        manifest_df.filter(is_csv), "file_id", options.block_bytes
    )
    csv_df = with_named_fields(records_df, REQUIRED_COLUMNS).select(
        "file_id",
        "row_no",
        *RAW_COLUMNS,
        F.when(F.col("row_no") == 0, F.col("header_names")).alias("header_names"),
        "read_error",
    )
    return read_workbooks(manifest_df.filter(~is_csv), REQUIRED_COLUMNS).unionByName(
        csv_df
    )


def describe_files(manifest_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Build ``UploadBatch.files`` by joining the manifest to each file's header and read error."""
    header_or_error_df = decoded_df.filter(
        F.isnotnull("header_names") | F.isnotnull("read_error")
    )
    summary_df = header_or_error_df.groupBy("file_id").agg(
        F.max("header_names").alias("header_names"),
        F.min("read_error").alias("read_error"),
    )
    files_df = manifest_df.select(
        "file_id", F.col("file_path").alias("file_name"), "modified_at"
    )
    return files_df.join(summary_df, "file_id", "left")


def read_uploads(
    manifest_df: DataFrame, options: Options = DEFAULTS, within: str | None = None
) -> UploadBatch:
    """Decode each file once and materialize the result, for jobs that make multiple passes.

    The rows are stored under ``within`` or the shared directory, so later passes read compact
    columnar data and all see the same version of each file.
    """
    decoded_df = materialize(decode_uploads(manifest_df, options), within)
    rows_df = decoded_df.filter(F.col("row_no") > 0).select(
        "file_id", "row_no", *RAW_COLUMNS
    )
    return UploadBatch(rows_df, describe_files(manifest_df, decoded_df))
