"""Pack numeric arrays into binary values (cells) to reduce shuffle overhead.

Each Spark row costs tens of bytes and about a microsecond per shuffle. For data with one record per
corpus token, a task therefore sends a single cell with all records for each destination. Persisted
cells are compressed. Cells that are read only once are raw array slices, which avoids per-cell work
on both sides of the shuffle.
"""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from meterloom import storage
from meterloom.llm.batches import raw_bytes
from meterloom.workspace import new_path

# Per-column header: dtype, value count and compressed size.
_HEADER_FORMAT = "<3sqq"


def pack_arrays(*columns: np.ndarray) -> bytes:
    """Split numeric arrays into byte planes (byte shuffle) and compress them into one cell."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for column in columns:
        planes = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        )
        stream = compressor.compressobj(size=column.nbytes)
        # Flush a block after each byte plane so that each plane is entropy-coded separately.
        body = b"".join(
            stream.compress(plane.copy())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        )
        body += stream.flush()
        parts += [
            struct.pack(
                _HEADER_FORMAT, column.dtype.str.encode(), len(column), len(body)
            ),
            body,
        ]
    return b"".join(parts)


def unpack_arrays(cell: bytes) -> list[np.ndarray]:
    """Decompress a cell created by ``pack_arrays`` into the original arrays."""
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    offset = 0
    while offset < len(cell):
        type_name, count, size = struct.unpack_from(_HEADER_FORMAT, cell, offset)
        offset += struct.calcsize(_HEADER_FORMAT) + size
        dtype = np.dtype(type_name.decode())
        planes = np.frombuffer(
            decompressor.decompress(cell[offset - size : offset]), np.uint8
        )
        columns.append(
            np.stack(planes.reshape(dtype.itemsize, count), axis=1).ravel().view(dtype)
        )
    return columns


def concat_cells(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Concatenate uncompressed cells into a single array of ``dtype``."""
    chunks = cells.chunks if isinstance(cells, pa.ChunkedArray) else [cells]
    return np.concatenate([raw_bytes(chunk)[1] for chunk in chunks]).view(dtype)


class ShardedCellStore:
    """A Parquet table in shared storage with at most one ``cell`` per ``shard``.

    It is partitioned by shard, so a task can read the cells it needs without a full shuffle.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_path(spark, "cells")

    def append(self, cells: DataFrame) -> DataFrame:
        """Append the rows for new shards and return the full table."""
        cells.write.parquet(
            self._folder, mode="append", partitionBy="shard", compression="none"
        )
        reader = cells.sparkSession.read.schema(cells.schema)
        return reader.parquet(storage.literal_path(self._folder))

    def read(self, shard: int) -> bytes | None:
        """Return the cell for a shard, or None if the shard has no cell."""
        filesystem, shard_dir = storage.resolve_filesystem(
            f"{self._folder}/shard={shard}"
        )
        for file in filesystem.get_file_info(
            fs.FileSelector(shard_dir, allow_not_found=True)
        ):
            if file.extension == "parquet":
                with pq.ParquetFile(file.path, filesystem=filesystem) as parquet_file:
                    return parquet_file.read(["cell"], use_threads=False)["cell"][
                        0
                    ].as_py()
        if not storage.exists(self._folder):
            raise FileNotFoundError(self._folder)
        return None
