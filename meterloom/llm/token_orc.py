"""ORC storage for token IDs, with stripe-level reads and lookups by document ID.

A store is a folder with two tables. ``tokens`` has one ORC file per shard, sorted by ascending
``doc_id``, with run-length encoded token IDs. ``shards`` holds each shard's global token offset.
It is written last, so a partially written store cannot be read by mistake.
"""

import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.batches import select_id_and_text, sizes_to_offsets, iter_text_blocks
from meterloom.llm.sharing import SharedModel, broadcast_if_small
from meterloom.llm.tokenizing import ID_TYPE, WordEncoder
from meterloom.storage import literal_path

_ROW_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Tasks read in units of stripes and skip in units of index strides."""

    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            # Format 0.12 stores integers with run-length encoding version 2 (RLEv2).
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 100,
            "orc.create.index": "true",
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    encoder: WordEncoder,
    end_id: int,
    folder: str,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each text, append ``end_id``, and write a new store to ``folder``.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task encodes and writes
    one partition. A null or empty text is stored as just ``end_id``. Null IDs sort first, and rows
    with duplicate IDs are all kept, ordered by text hash. Each text is one row, regardless of its
    length. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    shared_encoder = SharedModel(spark, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for block in iter_text_blocks(batches, limit=shared_encoder.value.block_bytes):
            offsets, ids = shared_encoder.value.encode(block["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(
                        offsets, pa.array(ids).cast(pa.int32())
                    ),
                }
            )
            tokens_written += len(ids)

    partitioned = select_id_and_text(docs).repartitionByRange("doc_id")
    rows = partitioned.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
        encode_partition, _ROW_SCHEMA
    )
    writer = rows.withColumn("shard", F.spark_partition_id()).write
    writer.options(**layout.writer_options()).orc(f"{folder}/tokens")

    # Collects only one row per task that wrote a file, and column pruning skips the token IDs.
    sizes = (
        _read_stored_rows(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shards = sizes.toArrow().sort_by("shard")
    starts = pa.array(sizes_to_offsets(shards["size"].to_numpy())[:-1])
    spark.createDataFrame(shards.append_column("shard_start", starts)).write.orc(
        f"{folder}/shards"
    )


def _read_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_ROW_SCHEMA}, shard int").orc(
        literal_path(f"{folder}/tokens")
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Stripes are read in parallel. The ``doc_ids`` filter, like any later filter on that column, is
    pushed down to the reader, which skips files, stripes and row groups using statistics and Bloom
    filters.
    """
    rows = _read_stored_rows(spark, folder)
    if doc_ids is not None:
        rows = rows.filter(F.col("doc_id").isin(list(doc_ids)))
    shards = spark.read.schema("shard int, shard_start long").orc(
        literal_path(f"{folder}/shards")
    )
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    return rows.join(broadcast_if_small(shards), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )


def checksum_ids(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy()
            bounds = pairwise(batch["ids"].offsets.to_pylist())
            checksums = [
                zlib.crc32(ids[start:end].astype(ID_TYPE)) for start, end in bounds
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    rows = tokens.select("doc_id", "start", "n_tokens", "ids")
    return rows.mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
