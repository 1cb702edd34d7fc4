"""Helpers for vectorised processing of Arrow batches in blocks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one block, unless the session already configures a size.

    Several copies of each batch are held off-heap, and the default batch size is sixteen blocks.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        # A batch includes the row that exceeds the limit, so leave headroom for that row.
        spark.conf.set(config_key, BLOCK_BYTES - (BLOCK_BYTES >> 5))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full, sanitised ``text`` of each row."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data bytes of a string or binary array without nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from ``values``, split at the given element offsets."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def slice_by_size(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive segments into slices of up to roughly ``limit``, without splitting any."""
    num_slices = -(-int(offsets[-1]) // limit)
    splits = np.searchsorted(offsets, np.linspace(0, offsets[-1], num_slices + 1)[1:-1])
    return (
        slice(*bounds)
        for bounds in pairwise(sorted({0, *splits.tolist(), len(offsets) - 1}))
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``limit`` bytes of ``column``."""
    for batch in batches:
        if batch.num_rows:
            offsets, _ = raw_bytes(batch[column])
            for row_slice in slice_by_size(offsets, limit):
                yield batch[row_slice]
                # Workers are reused across tasks and would otherwise retain their peak allocation.
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
