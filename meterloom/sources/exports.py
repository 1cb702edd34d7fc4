"""Read back completed exports using only their output files."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom import storage
from meterloom.functions.clock import parse_time_label
from meterloom.functions.naming import (
    DATA_SUFFIX,
    LOG_NAME,
    UNITS_SUFFIX,
    extract_folder_stem,
)
from meterloom.operators.rendering import UNITS_HEADER, warned_fields
from meterloom.options import DEFAULTS, Options
from meterloom.sources.csv_files import read_records, with_named_fields
from meterloom.sources.listing import describe_paths, list_entries


def _count_non_empty_values() -> Column:
    return F.size(F.array_remove(F.slice("fields", 2, F.size("fields")), "")).cast(
        "long"
    )


def _time_label() -> Column:
    return F.nullif(F.get("fields", 0), F.lit(""))


class ExportTree:
    """Reader for the export folders in a destination. Other entries are ignored.

    An unreadable export file fails the job, since verification must not skip it.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str | os.PathLike,
        options: Options = DEFAULTS,
    ):
        self._block_bytes = options.block_bytes
        self._folders = (
            list_entries(spark, destination)
            .filter("is_directory")
            .withColumnRenamed("file_path", "folder")
            .withColumn("stem", extract_folder_stem(F.col("folder")))
            .filter(F.isnotnull("stem"))
            .repartition(spark.sparkContext.defaultParallelism)
        )

    def lines(self) -> DataFrame:
        """Return the raw data file records without line terminators; line 0 is the header."""
        records_df = self._records(DATA_SUFFIX, raw=True)
        return records_df.select("folder", "line_no", F.get("fields", 0).alias("line"))

    def line_profiles(self) -> DataFrame:
        """Return each data line's ``time_label`` and counts of ``filled`` and ``blank`` values."""
        return self._data_records().select(
            "folder",
            "line_no",
            _time_label().alias("time_label"),
            _count_non_empty_values().alias("filled"),
            (F.size("header_names") - 1 - _count_non_empty_values()).alias("blank"),
        )

    def sizes(self) -> DataFrame:
        """Return each data file's counts of ``data_rows``, ``points`` and ``filled`` values."""
        by_folder = self.line_profiles().groupBy("folder")
        return by_folder.agg(
            F.count("*").alias("data_rows"),
            F.max(F.col("filled") + F.col("blank")).alias("points"),
            F.sum("filled").alias("filled"),
        )

    def values(self) -> DataFrame:
        """Unpivot to one reading per non-empty value; ``utc_time`` is null for empty labels."""
        field = F.col("field")
        position = F.col("position")
        return (
            self._data_records()
            .withColumn("utc_time", parse_time_label(_time_label()))
            .select("*", F.posexplode("fields").alias("position", "field"))
            .filter((position > 0) & (field != ""))
            .select(
                "folder",
                "line_no",
                F.get("header_names", position).alias("point_name"),
                "utc_time",
                field.cast("double").alias("reading"),
            )
        )

    def units(self) -> DataFrame:
        """Return the rows of the units files; ``units`` is null for an unknown field."""
        columns = dict(zip(UNITS_HEADER, ("device", "field_name", "units")))
        records_df = self._records(UNITS_SUFFIX).filter(F.col("line_no") > 0)
        return with_named_fields(records_df, columns).select(
            "folder", "line_no", *columns.values()
        )

    def warnings(self) -> DataFrame:
        """Return the unknown fields in each folder's log as ``warned_fields``, or null if none."""

        @F.arrow_udf("string")
        def read_logs(uris: pa.Array) -> pa.Array:
            return pa.array(map(storage.read_text, uris.to_pylist()), pa.string())

        log_text = read_logs(F.concat("uri", F.lit(f"/{LOG_NAME}")))
        return self._folders.select(
            "folder", warned_fields(log_text).alias("warned_fields")
        )

    def _data_records(self) -> DataFrame:
        return self._records(DATA_SUFFIX).filter(F.col("line_no") > 0)

    def _records(self, suffix: str, raw: bool = False) -> DataFrame:
        uri = F.concat("uri", F.lit("/"), "stem", F.lit(suffix)).alias("uri")
        files_df = describe_paths(self._folders.select("folder", uri)).filter(
            ~F.col("is_directory")
        )
        error_message = F.format_string(
            "Unreadable export: %s: %s", "folder", "read_error"
        )
        line_no = F.when(F.isnull("read_error"), F.col("row_no")).otherwise(
            F.raise_error(error_message)
        )
        return read_records(files_df, "folder", self._block_bytes, raw).withColumn(
            "line_no", line_no
        )
