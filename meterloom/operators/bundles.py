"""Reduce shuffle size by packing narrow rows that share a series key.

A reading is a timestamp and a value plus three key columns, so keys dominate a plain shuffle. A
*bundle* packs the rows with the same key in one block of a partition into a single row, storing the
``values`` columns as arrays. Row order affects the space saved, but never the results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sorting or aggregating this many narrow rows needs at most a few hundred megabytes per task.
ROWS_PER_TASK = 500_000
_BLOCK_BYTES = 48 << 20


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Estimate partitions from the row count, since bundles compress too well to size by bytes."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def pack_rows(rows: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Pack ``value_columns`` into arrays, grouping by all other columns, which must not be nested.

    Unlike ``collect_list``, this does not shuffle or sort, so a key may have several bundles.
    """
    keys = [name for name in rows.columns if name not in value_columns]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            indexed_keys = block.select(keys).append_column(
                "_row", pa.array(np.arange(len(block)))
            )
            groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "list")]
            )
            for batch in groups.to_batches():
                row_indices = batch["_row_list"]
                offsets = row_indices.offsets.to_numpy()
                grouped_values = block.select(list(value_columns)).take(
                    row_indices.flatten()
                )
                arrays = [
                    pa.ListArray.from_arrays(
                        offsets - offsets[0], column.combine_chunks()
                    )
                    for column in grouped_values.columns
                ]
                yield pa.record_batch(
                    [*batch.select(keys).columns, *arrays], [*keys, *value_columns]
                )
            pa.default_memory_pool().release_unused()

    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    fields = [f"`{name}` {types[name]}" for name in keys]
    fields += [f"`{name}` array<{types[name]}>" for name in value_columns]
    return rows.mapInArrow(pack_partition, ", ".join(fields))


def unpack_rows(bundles: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Explode bundles into rows without a shuffle. Any array except the first may be null."""
    first_column, *other_columns = value_columns
    exploded_df = bundles.select(
        *bundles.drop(first_column).columns,
        F.posexplode(first_column).alias("_place", first_column),
    )
    elements = {name: F.get(name, "_place") for name in other_columns}
    return exploded_df.withColumns(elements).select(bundles.columns)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            block = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield block
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
