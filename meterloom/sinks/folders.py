"""Write export folders from Spark tasks.

Every file is staged under a unique name and then moved into place, so readers never see a partial
file, and retried or duplicate tasks are idempotent. After each folder, the task writes an empty
marker file (a receipt) so an interrupted run can tell which folders are complete.
"""

import json
from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom import storage
from meterloom.functions.naming import DATA_SUFFIX, LOG_NAME, UNITS_SUFFIX
from meterloom.sources.listing import list_entries


def write_folders(
    rendered: DataFrame, destination: str, staging: str, receipts_dir: str
) -> None:
    """Write one folder per export, overwriting only the three export files if it already exists.

    Rows for each ``export_id`` must be contiguous: first the metadata row (``head``), then any rows
    with data lines (``text``). An export with no data lines has lost its input since it was
    planned; it is skipped and gets no receipt.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for export_batches in _group_by_export(batches):
            if (
                export_id := _write_folder(export_batches, destination, staging)
            ) is not None:
                storage.open_writer(f"{receipts_dir}/{export_id}").close()
        yield from ()

    written = rendered.select("export_id", "head", "text").mapInArrow(
        write_partition, "export_id bigint"
    )
    written.write.format("noop").mode("append").save()


def read_receipts(
    spark: SparkSession, receipts_dir: str, within: str | None = None
) -> DataFrame:
    """Return the ``export_id`` and completion time of every folder written by ``write_folders``."""
    return list_entries(spark, receipts_dir, within).select(
        F.col("file_path").try_cast("long").alias("export_id"),
        F.col("modified_at").alias("written_at"),
    )


def write_parts(rendered: DataFrame, staging: str) -> DataFrame:
    """Stage range-partitioned ``text`` without reshuffling and return each export's ordered ``parts``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for export_batches in _group_by_export(batches):
            first_batch = next(export_batches)
            uri = storage.stage(
                staging, map(_concat_text, chain([first_batch], export_batches))
            )
            yield first_batch.select(["export_id", "range"])[:1].append_column(
                "uri", pa.array([uri])
            )

    return (
        rendered.select("export_id", F.spark_partition_id().alias("range"), "text")
        .mapInArrow(write_partition, "export_id bigint, range int, uri string")
        .groupBy("export_id")
        .agg(F.sort_array(F.collect_list(F.struct("range", "uri"))).uri.alias("parts"))
    )


def _group_by_export(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split a stream of batches into one iterator per export, holding one batch in memory at a time."""

    def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["export_id"].to_numpy())) + 1
        return [
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        ]

    slices = chain.from_iterable(map(split_batch, batches))
    return (
        group
        for _, group in groupby(slices, key=lambda rows: rows["export_id"][0].as_py())
    )


def _concat_text(rows: pa.RecordBatch) -> pa.Buffer:
    texts = rows["text"].drop_null()
    list_array = pa.ListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(list_array, pa.scalar("", texts.type))[0].as_buffer()


def _write_folder(
    rows: Iterator[pa.RecordBatch], destination: str, staging: str
) -> int | None:
    first_batch = next(rows)
    metadata = json.loads(first_batch["head"][0].as_py())
    chunks = filter(len, map(_concat_text, chain([first_batch], rows)))
    peeked_chunks = list(islice(chunks, 1))
    if not peeked_chunks and not metadata["parts"]:
        return None
    data = chain([metadata["header"].encode()], peeked_chunks, chunks)
    staged_files = {
        metadata["stem"]
        + UNITS_SUFFIX: storage.stage(staging, [metadata["units"].encode()]),
        metadata["stem"] + DATA_SUFFIX: storage.stage(staging, data, metadata["parts"]),
        LOG_NAME: storage.stage(staging, [metadata["log"].encode()]),
    }
    folder = f"{destination}/{metadata['folder']}"
    storage.make_folder(folder)
    for name, uri in staged_files.items():
        storage.move(uri, f"{folder}/{name}")
    return first_batch["export_id"][0].as_py()
