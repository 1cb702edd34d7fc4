"""Build a globally sorted index of captures across archives with an external merge sort.

Each partition is sorted locally into a run, which is range-partitioned into shards at sampled keys.
One task per shard merges its runs with a loser tree. Runs are shuffled in blocks, each tagged with
the last key of the previous block. Sorting by that tag delivers blocks in the order the merge needs
them (Knuth's forecasting), so at most one block per run is held in memory.

The sort key ends with the capture's position in its archive, so the history of a frequently
captured URL can be split across as many shards as needed.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from meterloom.llm.batches import run_offsets
from meterloom.llm.sharing import broadcast_if_small, get_shuffle_partitions
from meterloom.workspace import materialize, scratch_folder

_SAMPLES_PER_SHARD = 64
_ROWS_PER_BATCH = 8192


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts URLs by site: ``org,example:8080)/path?a=1&b=2``.

    Lowercase the URL, strip the scheme, user info, leading ``www``, default port and fragment, and
    sort the query parameters. Input without a host is only lowercased.
    """
    text = F.lower(F.coalesce(url, F.lit("")))
    pattern = (
        r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]+)"
        r"(?::(?:80|443)(?!\d)|(:\d+))?([^?#]*)(?:\?([^#]*))?"
    )
    host, port, path, query = (
        F.regexp_extract(text, pattern, group) for group in range(1, 5)
    )
    site = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")")
    )
    page = F.concat(site, F.when(path == "", "/").otherwise(path))
    sorted_query = F.when(
        query != "", F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    return F.when(host == "", text).otherwise(F.concat_ws("?", page, sorted_query))


def loser_tree_merge(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge runs sorted by the first field of their items, preferring the earlier run on ties.

    Each internal node stores the loser of its comparison, so replacing the winner takes only one
    comparison per level.
    """
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def compare_runs(i: int, j: int) -> tuple[int, int]:
        i_wins = heads[i] and (not heads[j] or (heads[i][0], i) < (heads[j][0], j))
        return (i, j) if i_wins else (j, i)

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if runs else None
    while runs and heads[winner]:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + num_runs) // 2
        while node:
            winner, losers[node] = compare_runs(winner, losers[node])
            node //= 2


def build_capture_index(
    captures: DataFrame, shard_captures: int = 2_000_000, block_captures: int = 256
) -> DataFrame:
    """Sort the output of ``read_captures`` globally by URL key and time, and materialise it.

    Adds ``url_key``, a 0-based global ``position`` and a 1-based ``capture_number`` per URL key.
    Null timestamps sort first. Ties are broken by ``page_id`` (nulls first), then by position in
    the archives. Duplicate records are retained. Other columns are preserved unless they have one
    of the three new names. Empty input returns an empty index.
    """
    spark = captures.sparkSession
    keyed = captures.withColumn("url_key", url_key(F.col("url"))).drop(
        "position", "capture_number"
    )
    with scratch_folder(spark) as scratch:
        runs = materialize(
            keyed.select(_sort_key(), F.struct(keyed["*"]).alias("row")), scratch
        )
        boundaries = _sample_shard_boundaries(runs, shard_captures)
        blocks = _split_runs_into_blocks(
            runs.sortWithinPartitions("key"), boundaries, block_captures
        )
        by_shard = blocks.repartitionById(len(boundaries) + 1, "shard")
        merged = materialize(
            _merge_shards(by_shard.sortWithinPartitions("shard", "after"))
        )
    return _assign_global_positions(merged)


def _sort_key() -> Column:
    """Build an order-preserving binary sort key, with a trailing row id to make it unique."""

    def to_sortable_hex(column: Column) -> Column:
        unsigned = column.cast("long").bitwiseXOR(-(1 << 63))
        return F.coalesce(F.lpad(F.hex(unsigned), 16, "0"), F.lit(""))

    fields = (
        F.unix_micros("captured_at"),
        F.col("page_id"),
        F.xxhash64("archive"),
        F.col("offset"),
        F.monotonically_increasing_id(),
    )
    return (
        F.concat_ws("\0", "url_key", *map(to_sortable_hex, fields))
        .cast("binary")
        .alias("key")
    )


def _sample_shard_boundaries(runs: DataFrame, shard_captures: int) -> list[bytes]:
    """Estimate boundary keys for evenly sized shards from a fixed number of samples per shard."""
    row_count = runs.count()
    num_shards = max(
        get_shuffle_partitions(runs.sparkSession), -(-row_count // shard_captures)
    )
    fraction = min(1.0, num_shards * _SAMPLES_PER_SHARD / max(row_count, 1))
    sample = sorted(
        runs.select("key").sample(fraction, seed=0).toArrow()["key"].to_pylist()
    )
    return sorted(
        {sample[len(sample) * i // num_shards] for i in range(1, num_shards) if sample}
    )


def _split_runs_into_blocks(
    runs: DataFrame, boundaries: list[bytes], block_captures: int
) -> DataFrame:
    """Split each sorted partition into blocks; its first block per shard has a null ``after``."""
    boundary_keys = np.array(boundaries, object)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_shard = last_key = None
        for batch in filter(len, batches):
            keys = batch["key"].to_numpy(zero_copy_only=False)
            shards = np.searchsorted(boundary_keys, keys, side="right").astype(np.int32)
            offsets = np.union1d(
                run_offsets(shards), range(0, len(keys), block_captures)
            )
            prev_keys = []
            for start, end in pairwise(offsets):
                prev_keys.append(last_key if shards[start] == last_shard else None)
                last_shard = shards[start]
                last_key = keys[end - 1]
            yield pa.record_batch(
                {
                    "shard": shards[offsets[:-1]],
                    "after": pa.array(prev_keys, pa.binary()),
                    "keys": pa.ListArray.from_arrays(offsets, batch["key"]),
                    "rows": pa.ListArray.from_arrays(offsets, batch["row"]),
                }
            )

    schema = StructType.fromDDL("shard int, after binary, keys array<binary>")
    return runs.mapInArrow(
        split_batches, schema.add("rows", ArrayType(runs.schema["row"].dataType))
    )


class _ShardBlockReader:
    """Reads a shard's blocks as sorted runs. The stream must start with every run's first block."""

    def __init__(self, blocks: Iterator[tuple]):
        self._blocks = blocks
        self._waiting = next(blocks)

    def runs(self) -> list[Iterator[tuple[bytes, pa.StructScalar]]]:
        return [
            self._run(first_block)
            for first_block in iter(lambda: self._take(None), None)
        ]

    def _take(
        self, last_key: bytes | None
    ) -> tuple[list[bytes], pa.StructArray] | None:
        """Consume the next block if its ``after`` key equals ``last_key``, else return None."""
        if self._waiting is None or self._waiting[1].as_py() != last_key:
            return None
        (_, _, keys, rows), self._waiting = self._waiting, next(self._blocks, None)
        # Copy the rows so that the source batch can be freed.
        return keys.as_py(), pa.concat_arrays([rows.values])

    def _run(self, block: tuple | None) -> Iterator[tuple[bytes, pa.StructScalar]]:
        while block:
            yield from zip(*block)
            block = self._take(block[0][-1])


def _merge_shards(blocks: DataFrame) -> DataFrame:
    """Merge each shard's runs, numbering rows per shard (``place``) and URL key (``number``)."""

    def merge_shard(shard: pa.Scalar, shard_blocks: Iterator[tuple]) -> Iterator[tuple]:
        merged = enumerate(
            row for _, row in loser_tree_merge(_ShardBlockReader(shard_blocks).runs())
        )
        for _, url_captures in groupby(
            merged, lambda entry: entry[1]["url_key"].as_py()
        ):
            for capture_number, (position, row) in enumerate(url_captures, 1):
                yield shard.as_py(), position, capture_number, row

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = chain.from_iterable(zip(*batch.columns) for batch in batches)
        entries = chain.from_iterable(
            merge_shard(*shard) for shard in groupby(stream, itemgetter(0))
        )
        while rows := list(islice(entries, _ROWS_PER_BATCH)):
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.record_batch(columns, ["shard", "place", "number", "row"])

    schema = StructType.fromDDL("shard long, place long, number long")
    return blocks.mapInArrow(
        merge_batches, schema.add("row", blocks.schema["rows"].dataType.elementType)
    )


def _assign_global_positions(merged: DataFrame) -> DataFrame:
    """Convert shard-local row numbers to global ones. The windows process one row per shard."""
    key, size = F.col("row.url_key"), F.col("size")
    shard_stats = merged.groupBy("shard").agg(
        F.count("*").alias("size"),
        F.xxhash64(F.max_by(key, "place")).alias("last_key"),
        F.max_by("number", "place").alias("last_count"),
    )
    shard_window = Window.orderBy("shard")
    running_count = F.sum("last_count").over(
        Window.partitionBy("last_key").orderBy("shard")
    )
    shard_offsets = shard_stats.withColumn("so_far", running_count).select(
        "shard",
        (F.sum(size).over(shard_window) - size).alias("rows_before"),
        F.lag("last_key").over(shard_window).alias("open_key"),
        F.lag("so_far").over(shard_window).alias("open_count"),
    )
    prior_captures = F.when(
        F.xxhash64(key) == F.col("open_key"), F.col("open_count")
    ).otherwise(0)
    return merged.join(broadcast_if_small(materialize(shard_offsets)), "shard").select(
        "row.*",
        (F.col("rows_before") + F.col("place")).alias("position"),
        (prior_captures + F.col("number")).alias("capture_number"),
    )
