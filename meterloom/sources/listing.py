"""Input file discovery from a directory or a list of requested paths.

A *manifest* has one row per input file: ``file_id`` (ascending in processing order), the
user-facing ``file_path``, ``uri``, ``file_format``, ``size_bytes`` and ``modified_at``.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom import storage
from meterloom.functions.naming import input_format
from meterloom.model import InputError
from meterloom.operators.skew import prepare_for_skew_join
from meterloom.options import MEBIBYTE
from meterloom.workspace import materialize, new_path

_METADATA_SCHEMA = "is_directory boolean, size_bytes bigint, modified_at timestamp_ntz"
_LISTING_PAGE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_directory": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_ENTRIES_PER_PAGE = 100_000
_BYTES_PER_TASK = 128 * MEBIBYTE
_FILE_OPEN_COST_BYTES = MEBIBYTE // 16
# Matches an empty, "." or ".." segment, which no canonical path under the root contains.
_NON_CANONICAL_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)"


def _extract_metadata(entries: Sequence[fs.FileInfo]) -> dict[str, pa.Array]:
    is_directory = {fs.FileType.File: False, fs.FileType.Directory: True}
    mtime_micros = [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries]
    return {
        "is_directory": pa.array(
            [is_directory.get(entry.type) for entry in entries], pa.bool_()
        ),
        "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
        "modified_at": pa.array(mtime_micros, pa.timestamp("us")),
    }


def list_entries(
    spark: SparkSession, directory: str | os.PathLike, within: str | None = None
) -> DataFrame:
    """List the top-level entries of a directory in arbitrary order.

    Unlike Spark's built-in file sources, this includes empty files and names starting with ``_`` or
    ``.``. The listing is written page by page to a table under ``within`` or the shared directory.
    """
    root = storage.qualify_path(spark, directory)
    if storage.get_file_info(root).type != fs.FileType.Directory:
        raise InputError(f"Not a directory: {directory}")
    listing_dir = new_path(spark, "listing", within)
    entries = storage.iterate_folder(spark, root)
    storage.make_folder(listing_dir)
    for page_no, page in enumerate(
        iter(lambda: list(islice(entries, _ENTRIES_PER_PAGE)), [])
    ):
        with storage.open_writer(f"{listing_dir}/page-{page_no}.parquet") as file:
            pq.write_table(
                pa.table(list(zip(*page)), schema=_LISTING_PAGE_SCHEMA), file
            )
    reader = spark.read.schema(f"file_path string, {_METADATA_SCHEMA}")
    listing_df = reader.parquet(storage.literal_path(listing_dir))
    return listing_df.withColumn("uri", F.concat(F.lit(f"{root}/"), "file_path"))


def list_directory(
    spark: SparkSession, directory: str | os.PathLike, within: str | None = None
) -> DataFrame:
    """Return ``list_entries`` with a ``file_id`` that increases in path order."""
    sorted_df = list_entries(spark, directory, within).orderBy("file_path")
    return materialize(
        sorted_df.withColumn("file_id", F.monotonically_increasing_id() + 1), within
    )


def list_file(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """List a single file with the same columns as ``list_directory``."""
    uri = storage.qualify_path(spark, path)
    entry = storage.get_file_info(uri)
    if not entry.is_file:
        raise InputError(f"Not a file: {path}")
    columns = {
        "file_id": [1],
        "file_path": [entry.base_name],
        "uri": [uri],
    } | _extract_metadata([entry])
    return spark.createDataFrame(
        pa.table(columns),
        f"file_id bigint, file_path string, uri string, {_METADATA_SCHEMA}",
    )


def describe_paths(paths_df: DataFrame) -> DataFrame:
    """Fetch metadata for each ``uri`` in parallel; ``is_directory`` is null for missing paths."""

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = _extract_metadata(
                [storage.get_file_info(uri) for uri in batch["uri"].to_pylist()]
            )
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | metadata
            )

    return paths_df.mapInArrow(
        fetch_metadata, f"{paths_df.schema.toDDL()}, {_METADATA_SCHEMA}"
    )


def filter_input_files(entries_df: DataFrame) -> DataFrame:
    """Build a manifest of the files with a CSV or workbook extension."""
    files_df = entries_df.filter(~F.col("is_directory"))
    return files_df.withColumn("file_format", input_format(F.col("file_path"))).dropna(
        subset="file_format"
    )


def derive_entries_from_paths(files_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``is_directory`` for relative paths and their parent directories."""
    num_segments = F.size(F.split("file_path", "/"))
    return (
        files_df.select(
            "file_path", F.explode(F.sequence(F.lit(1), num_segments)).alias("depth")
        )
        .groupBy(F.expr("substring_index(file_path, '/', depth)").alias("entry"))
        .agg(F.bool_or(F.col("depth") < num_segments).alias("is_directory"))
        .withColumnRenamed("entry", "file_path")
    )


def resolve_requested_paths(requests_df: DataFrame, root: str | None) -> DataFrame:
    """Fetch metadata for each distinct requested path, strictly under ``root`` if one is given."""
    path = F.col("file_path")
    paths_df = (
        requests_df.select(F.trim(path).alias("file_path"))
        .filter(path != "")
        .distinct()
    )
    if root is None:
        return describe_paths(paths_df.withColumn("uri", path))
    canonical_df = paths_df.filter(~path.rlike(_NON_CANONICAL_PATH_PATTERN))
    return describe_paths(
        canonical_df.withColumn("uri", F.concat(F.lit(f"{root}/"), path))
    )


def validate_requests(requests_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join each request to its listing entry and add the validation result as ``verdict``.

    Paths must match exactly after trimming spaces, and only the first request for a file is
    ``ACCEPTED``.
    """
    trimmed_df = requests_df.select(
        "request_id", F.trim("file_path").alias("file_path")
    )
    first_requests_df = trimmed_df.groupBy("file_path").agg(
        F.min("request_id").alias("first_request")
    )
    verdict = (
        F.when(F.isnull("file_path") | (F.col("file_path") == ""), "BLANK")
        .when(F.col("is_directory"), "DIRECTORY")
        .when(F.isnull("is_directory"), "NOT_FOUND")
        .when(input_format(F.col("file_path")).isNull(), "UNSUPPORTED_FORMAT")
        .when(F.col("request_id") > F.col("first_request"), "REPEATED")
        .otherwise("ACCEPTED")
    )
    joined_df = trimmed_df.join(
        prepare_for_skew_join(first_requests_df.join(entries_df, "file_path")),
        "file_path",
        "left",
    )
    return joined_df.withColumn("verdict", verdict).drop("first_request")


def measure_files(files_df: DataFrame) -> tuple[int, int]:
    """Return the number of read tasks to use and the largest file size in bytes."""
    size = F.col("size_bytes")
    num_files, total_bytes, max_file_bytes = files_df.agg(
        F.count("*"), F.sum(size), F.max(size)
    ).first()
    tasks_by_size = (
        (total_bytes or 0) + num_files * _FILE_OPEN_COST_BYTES
    ) // _BYTES_PER_TASK
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (max(parallelism, tasks_by_size), max_file_bytes) if num_files else (1, 0)
