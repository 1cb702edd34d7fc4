"""Best-fit packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing needs only their counts: at most
``capacity`` numbers, regardless of corpus size. The plan allocates slot ranges for each length, and
each piece is mapped to a slot by its rank among the pieces of that length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.batches import (
    binary_array,
    select_id_and_text,
    sizes_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from meterloom.llm.sharing import BROADCAST_ROWS, SharedModel
from meterloom.llm.tokenizing import WordEncoder
from meterloom.workspace import materialize

_MIN_SALTS = 64
# Rows may include token ids, so the salted group that one task sorts is sized in tokens: 32 MB of ids.
_TOKENS_PER_SALT = 8_000_000


class SlotRange(NamedTuple):
    """A range of ``pieces`` slots for pieces of one length, with ranks starting at ``first_rank``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` pieces, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, equivalent to packing one piece at a time.

    Sequences with the same layout are handled as one run. Each length adds at most two runs, so
    the plan size is bounded by ``capacity`` rather than by the counts.
    """
    runs_by_free_space: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} ids does not suit sequences of {capacity}."
            )
        assigned = 0
        while assigned < count:
            free_space = next(
                (r for r in range(length, capacity) if runs_by_free_space[r]), capacity
            )
            # The best-fit sequence remains the best fit while another piece of this length fits.
            per_sequence = min(free_space // length, count - assigned)
            required = (count - assigned) // per_sequence
            if free_space == capacity:
                runs_by_free_space[free_space].append((n_sequences, required))
                n_sequences += required
            run_start, available = runs_by_free_space[free_space].pop()
            used = min(required, available)
            if used < available:
                runs_by_free_space[free_space].append(
                    (run_start + used, available - used)
                )
            runs_by_free_space[free_space - per_sequence * length].append(
                (run_start, used)
            )
            plan.append(
                SlotRange(
                    length,
                    assigned,
                    used * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            assigned += used * per_sequence
    return plan


def tokenize_into_pieces(
    docs: DataFrame, encoder: WordEncoder, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Every piece after a document's first is full. A null or empty text yields one
    piece containing the end id. Duplicate rows and rows with a null id are processed normally.
    Other columns are ignored, and empty input returns no pieces.
    """
    shared_encoder = SharedModel(docs.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, limit=shared_encoder.value.block_bytes):
            offsets, ids = shared_encoder.value.encode(block["text"], end_id)
            full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            row_index = np.repeat(np.arange(block.num_rows), full_pieces + 1)
            piece_index = concat_ranges(np.zeros_like(remainder), full_pieces + 1)
            length = np.where(piece_index == 0, remainder[row_index] + 1, capacity)
            piece_offsets = sizes_to_offsets(length)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[row_index],
                    "length": length,
                    "ids": binary_array(piece_offsets, ids),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_batches, schema)


def assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns pass through, except
    that existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are
    ranked by their column values, so the result does not depend on partitioning. Duplicate rows
    each get a slot.
    """
    row_struct = F.struct(pieces.drop("sequence_id", "offset")["*"]).alias("row")
    materialized = materialize(pieces.select(F.col("length").cast("long"), row_struct))
    histogram = dict(materialized.groupBy("length").count().collect())
    plan = plan_slots(histogram, capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotRange._fields, columns)))
    )

    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        _rank_within_length(materialized, salts_by_length(histogram))
        .join(F.broadcast(slots) if len(plan) <= BROADCAST_ROWS else slots, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def salts_by_length(histogram: Mapping[int, int]) -> dict[int, int]:
    """Return the salt count for each length with too many tokens for the default salt count."""
    salt_counts = {
        length: -(-length * count // _TOKENS_PER_SALT)
        for length, count in histogram.items()
    }
    return {
        length: n_salts
        for length, n_salts in salt_counts.items()
        if n_salts > _MIN_SALTS
    }


def _rank_within_length(pieces: DataFrame, salt_counts: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window to avoid skew on common lengths."""
    map_arrays = (
        F.lit(list(items)).cast("array<long>")
        for items in (salt_counts, salt_counts.values())
    )
    n_salts = F.coalesce(
        F.try_element_at(F.map_from_arrays(*map_arrays), "length"), F.lit(_MIN_SALTS)
    )
    salted = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), n_salts)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    group_counts = salted.groupBy("length", "salt").count()
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row")
    )
    return (
        salted.withColumn("rank", local_rank - 1)
        .join(
            group_counts.select("length", "salt", rank_offset.alias("earlier")),
            ["length", "salt"],
        )
        .select("length", "row", (F.col("earlier") + F.col("rank")).alias("rank"))
    )


def build_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of assigned pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids``, and the pieces' ``doc_ids`` and ``offsets``, from
    which a trainer can build attention masks. Each group holds at most one sequence's token ids.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
