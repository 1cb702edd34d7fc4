"""A word-level probabilistic suffix tree language model.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). Every context that occurs at least
twice is a candidate, and is retained if its next-word distribution diverges from that of its
parent (the context without its oldest word). Each token is scored using the longest retained
context that precedes it.

The tree grows with the corpus, so only the top tree (the most frequent contexts) is broadcast to
every task. All other contexts are stored in ``subtrees``, sharded by context hash. Where a context
is stored does not affect whether it is retained.

The next-word counts of the frequent contexts span the whole vocabulary, so they are sharded too.
Each text block looks up each of its distinct events once. Frequent words are salted with the
preceding word, so common words, phrases and duplicate documents do not cause shard skew.

Texts are lowercased (ASCII only) and split on ASCII whitespace. Each text ends with a boundary
token, which also serves as the context of its first word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import (
    binary_array,
    slice_by_size,
    select_id_and_text,
    sizes_to_offsets,
    raw_bytes,
    run_offsets,
    iter_text_blocks,
    sanitize_text,
)
from meterloom.llm.cells import (
    ShardedCellStore,
    concat_cells,
    pack_arrays,
    unpack_arrays,
)
from meterloom.llm.counting import (
    NextWordCounts,
    SortedHashIndex,
    gather,
    group,
    narrow,
    find_representative_rows,
)
from meterloom.llm.sharing import SharedModel, freeze_worker_gc, get_shuffle_partitions
from meterloom.llm.subtrees import (
    BOUNDARY,
    ROOT,
    TokenPaths,
    Subtrees,
    count_levels,
    extend,
    prune_subtrees,
    find_recurring_contexts,
)
from meterloom.llm.words import mix_bits, hash_words
from meterloom.workspace import (
    materialize,
    scratch_folder,
    short_lived_shuffles,
    unmixed_retries,
)

_EVENTS_PER_MERGE = 1_000_000
# Score texts in slices to limit disk usage. Each slice rereads the model, so cap the slice count.
_BYTES_PER_SLICE, _MOST_SLICES = 64 << 20, 4
# Fit shards in two passes over the texts, also to limit disk usage. The first pass additionally
# computes the top tree's next-word counts, so it gets the smaller share of the subtrees.
_FIRST_PASS_SHARE = 0.44
# Chunk size for tokenization and tree traversal, small enough to keep the arrays in CPU cache.
_BYTES_PER_PIECE = 256 << 10
_CELLS_SCHEMA = "block long, shard int, cell binary, extra binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Settings:
    """Parameters for context selection and smoothing.

    ``min_share`` only controls where a context is stored. A recurring context is always broadcast
    if it precedes at least that fraction of the tokens, and never if it precedes less than half
    that fraction, so at most ``2 * max_depth / min_share`` are broadcast. The rest are sharded.
    ``min_divergence`` is in nats per token. Each state subtracts ``discount`` from every count and
    assigns that mass, plus ``strength``, to its parent's distribution. The root uses additive
    smoothing, with a pseudocount of 0.5 for every word, including the unknown word.
    """

    max_depth: int = 4
    min_share: float = 1e-5
    min_divergence: float = 0.01
    discount: float = 0.85
    strength: float = 50.0
    tokens_per_shard: int = 5_000_000


@dataclass(frozen=True)
class Tree:
    """Frequent contexts sorted by depth and hash. A state is an array index; 0 is the root.

    ``branch`` is the ancestor at depth one. ``total`` and ``distinct`` count the training tokens
    that follow a context, and ``longest_kept`` is its longest retained suffix. Adding a word hash
    to a context's entry in ``seeds`` gives the hash of the extended context. A word's ID (``names``
    in ``Events``) is the state of its single-word context, or the root for a rare word.
    """

    settings: Settings
    hashes: np.ndarray
    seeds: np.ndarray
    by_depth: SortedHashIndex
    depth: np.ndarray
    parent: np.ndarray
    branch: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    longest_kept: np.ndarray

    @property
    def name_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.depth))

    @property
    def count_type(self) -> np.dtype:
        return np.min_scalar_type(self.total[ROOT])

    @property
    def path_width(self) -> int:
        return max(self.settings.max_depth, 1) + 1

    def find(self, hashes: np.ndarray, depth: int) -> np.ndarray:
        """Look up the states of context hashes at ``depth``, defaulting to the root if missing."""
        return self.by_depth.find(depth, hashes, ROOT).astype(self.name_type)

    def walk(self, tokens: np.ndarray) -> tuple["Events", np.ndarray]:
        """Match each token to its longest frequent context, whether retained or not.

        Return the events and the hash of each next longer context (0 if it cannot be extended).
        """
        word_ids = self.find(tokens, 1)
        states = np.roll(word_ids, 1)
        entry_hashes = np.roll(tokens, 1) * (self.settings.max_depth > 0)
        positions = np.flatnonzero(states != ROOT)
        for depth in range(2, self.settings.max_depth + 1):
            entry_hashes[positions] = 0
            positions = positions[tokens[positions - (depth - 1)] != BOUNDARY]
            entry_hashes[positions] = extended = (
                gather(self.seeds, states[positions]) + tokens[positions - depth]
            )
            matches = self.find(extended, depth)
            frequent = np.flatnonzero(matches != ROOT)
            positions = positions[frequent]
            states[positions] = matches[frequent]
        entry_hashes[positions] = 0
        return Events(tokens, word_ids, states), entry_hashes

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given training counts."""
        return (counts + 0.5) / (self.total[ROOT] + 0.5 * (self.distinct[ROOT] + 1))


class Events(NamedTuple):
    """Parallel arrays of word hashes, word IDs and preceding context states."""

    words: np.ndarray
    names: np.ndarray
    states: np.ndarray

    def take(self, rows: np.ndarray) -> "Events":
        return Events(*(gather(column, rows) for column in self))

    def hashes(self, tree: Tree) -> np.ndarray:
        return gather(tree.seeds, self.states) + self.words

    def to_cells(self, tree: Tree, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Serialize events into cells split at ``offsets``, storing hashes only for rare words."""
        pairs = np.stack([self.names, self.states], axis=1, dtype=tree.name_type)
        rare_rows = np.flatnonzero(self.names == ROOT)
        extra = binary_array(rare_rows.searchsorted(offsets), self.words[rare_rows])
        return {"cell": binary_array(2 * offsets, pairs.ravel()), "extra": extra}

    @staticmethod
    def from_cells(tree: Tree, cells: pa.RecordBatch | pa.Table) -> "Events":
        pairs = concat_cells(cells["cell"], tree.name_type)
        return Events.of_names(
            tree, pairs[::2], pairs[1::2], concat_cells(cells["extra"], np.uint64)
        )

    @staticmethod
    def of_names(
        tree: Tree, word_ids: np.ndarray, states: np.ndarray, rare_hashes: np.ndarray
    ) -> "Events":
        words = gather(tree.hashes, word_ids)
        words[np.flatnonzero(word_ids == ROOT)] = rare_hashes
        return Events(words, word_ids, states.astype(np.int64))


class ShardCounts:
    """One shard's next-word counts. A context's counts include those of its descendants."""

    def __init__(self, tree: Tree, cell: bytes | None):
        empty = np.empty(0, np.int64)
        empty_columns = empty.view(np.uint64), np.zeros_like(tree.depth), empty, empty
        self.tree = tree
        self._next_words = NextWordCounts(
            *(unpack_arrays(cell) if cell else empty_columns)
        )

    def counted_events(self) -> tuple[Events, np.ndarray]:
        words = self._next_words.words
        counts = self._next_words.counts.astype(np.int64)
        states = np.repeat(np.arange(len(self.tree.depth)), self._next_words.distinct)
        return Events(words, self.tree.find(words, 1), states), counts

    def predict(
        self, events: Events, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count of each event's word and the event's smoothed probability.

        Set ``left_out=1`` for a leave-one-out estimate, which excludes one occurrence of the event.
        """
        tree, settings = self.tree, self.tree.settings
        # A frequent word's count is split across shards, but equals its single-word context total.
        word_counts = tree.total.take(events.names)
        rare_rows = np.flatnonzero(events.names == ROOT)
        word_counts[rare_rows] = self._next_words.count(ROOT, events.words[rare_rows])

        probability = np.zeros(len(events.words))
        weight = np.ones(len(events.words))
        rows = np.arange(len(weight))
        states = events.states
        while len(non_root := np.flatnonzero(states != ROOT)):
            rows, states = rows[non_root], states[non_root]
            count = self._next_words.count(states, events.words[rows]) - left_out
            distinct = tree.distinct[states] - left_out * (count == 0)
            scale = weight[rows] / (tree.total[states] - left_out + settings.strength)
            probability[rows] += scale * np.maximum(count - settings.discount, 0)
            weight[rows] = scale * (settings.strength + settings.discount * distinct)
            states = tree.parent[states]
        return word_counts, probability + weight * tree.base(word_counts - left_out)


@dataclass(frozen=True)
class Model:
    """A fitted model: the top tree and two stored tables with one ``cell`` per ``shard``.

    The first ``shards`` shard IDs hold the top tree's next-word ``counts``, and the next
    ``subtree_shards`` IDs hold the ``subtrees`` below it.
    """

    tree: Tree
    counts: ShardedCellStore
    shards: int
    subtrees: ShardedCellStore
    subtree_shards: int

    @property
    def train_tokens(self) -> int:
        return int(self.tree.total[ROOT])


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text offsets and token hashes. The last token (index -1) is a boundary token."""
    offsets, hashes, _ = hash_words(pc.ascii_lower(texts))
    return offsets + np.arange(len(offsets)), np.insert(hashes, offsets[1:], BOUNDARY)


def _tokenized_pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        tokenize(texts[rows])
        for rows in slice_by_size(raw_bytes(texts)[0], _BYTES_PER_PIECE)
    )


def _walk_texts(
    tree: Tree, texts: pa.Array, num_shards: int
) -> tuple[np.ndarray, Events, np.ndarray]:
    """Return each text's token count, and each token's event and subtree shard ID.

    Tokens without a subtree get the sentinel shard ID ``num_shards``.
    """
    chunks = []
    for offsets, words in _tokenized_pieces(texts):
        tokens, entry_hashes = tree.walk(words)
        shard_ids = np.where(
            entry_hashes != 0, _hash_to_shard(entry_hashes, num_shards), num_shards
        )
        chunks.append((np.diff(offsets), *tokens, shard_ids))
    n_tokens, *tokens, shard_ids = map(np.concatenate, zip(*chunks))
    return n_tokens, Events(*tokens), shard_ids


def fit(docs: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit a model on the ``text`` column. A null or empty text is a single boundary token.

    Rows are not deduplicated. A model fitted on empty input assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    with short_lived_shuffles(spark):
        tree, n_tokens = _build_frequent_tree(texts, settings)
        num_shards = max(
            get_shuffle_partitions(spark), -(-n_tokens // settings.tokens_per_shard)
        )
        # Each token is shuffled with its full context, so a subtree shard holds fewer tokens.
        num_subtree_shards = max(
            num_shards, -(-n_tokens * settings.max_depth // settings.tokens_per_shard)
        )
        model = Model(
            tree,
            ShardedCellStore(spark),
            num_shards,
            ShardedCellStore(spark),
            num_subtree_shards,
        )
        split = num_shards + int(num_subtree_shards * _FIRST_PASS_SHARE)
        for shard_range in range(split), range(split, num_shards + num_subtree_shards):
            with scratch_folder(spark) as scratch:
                cells = materialize(_count_shards(texts, model, shard_range), scratch)
                if shard_range.start == 0:
                    counts = model.counts.append(
                        cells.filter("block IS NULL")["shard", "cell"]
                    )
                    model = replace(model, tree=_with_totals(tree, counts))
                subtrees = model.subtrees.append(
                    _select_retained_contexts(model, cells.filter("block IS NOT NULL"))
                )
        stems = subtrees.select(F.explode("stems")).distinct().toArrow()[0].to_numpy()
        return replace(model, tree=_prune_tree(model.tree, counts, stems))


def _build_frequent_tree(texts: DataFrame, settings: Settings) -> tuple[Tree, int]:
    """Find the frequent contexts at all depths and count the tokens in a single pass.

    Each block emits only contexts above ``min_share / 2``, which bounds the undercount of the
    aggregated frequency by the same amount. A context is always emitted with its suffixes, so the
    result forms a tree. Contexts missed here are counted exactly in a subtree.
    """
    half_share = settings.min_share / 2

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for block in iter_text_blocks(batches):
            tokens = np.concatenate(
                [words for _, words in _tokenized_pieces(block["text"])]
            )
            positions = np.arange(len(tokens))
            parents = np.zeros_like(tokens)
            yield _context_rows(0, parents[:1], parents[:1], np.array([len(tokens)]))
            for depth in range(1, settings.max_depth + 1):
                oldest_words = tokens[positions - depth]
                contexts = extend(parents, oldest_words)
                representatives = find_representative_rows(contexts)
                counts = np.bincount(representatives)
                is_frequent = counts > half_share * len(tokens)
                rows = np.flatnonzero(is_frequent)
                yield _context_rows(depth, contexts[rows], parents[rows], counts[rows])
                extendable = np.flatnonzero(
                    is_frequent[representatives] & (oldest_words != BOUNDARY)
                )
                positions = positions[extendable]
                parents = contexts[extendable]

    partial_counts = texts.mapInArrow(
        count_contexts, "depth long, context long, parent long, count long"
    )
    totals = partial_counts.groupBy("depth", "context", "parent").agg(
        F.sum("count").alias("count")
    )
    with scratch_folder(texts.sparkSession) as scratch:
        totals = materialize(totals, scratch)
        n_tokens = totals.filter("depth = 0").agg(F.sum("count")).first()[0] or 0
        frequent = totals.filter("depth > 0").filter(
            F.col("count") >= max(half_share * n_tokens, 2)
        )
        collected = frequent.toArrow()

    depth, hashes, parents = (
        np.append(0, collected[i]).astype(np.int64) for i in range(3)
    )
    order = np.lexsort((hashes.view(np.uint64), depth))
    depth, (hashes, parents) = depth[order], np.uint64([hashes[order], parents[order]])
    parent = pc.index_in(parents, pa.array(hashes)).to_numpy().astype(np.int64)
    states = branch = np.arange(len(depth))
    for _ in range(settings.max_depth):
        branch = np.where(depth[branch] > 1, parent[branch], branch)
    placeholder = np.zeros_like(depth)
    by_depth = SortedHashIndex(
        hashes, np.bincount(depth, minlength=settings.max_depth + 2), room=8
    )
    contexts = hashes, mix_bits(hashes), by_depth, depth, parent, branch
    return Tree(settings, *contexts, placeholder, placeholder, narrow(states)), n_tokens


def _context_rows(
    depth: int, contexts: np.ndarray, parents: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    columns = (
        np.full_like(counts, depth),
        contexts.view(np.int64),
        parents.view(np.int64),
        counts,
    )
    return pa.record_batch(list(columns), ["depth", "context", "parent", "count"])


def _hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map hashes to shards by their low 32 bits, keeping the high bits uniform within a shard."""
    return ((hashes & 0xFFFFFFFF) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def _rows_by_shard(shard_ids: np.ndarray, num_shards: int) -> np.ndarray:
    rows = np.flatnonzero(shard_ids < num_shards)
    return gather(rows, np.argsort(shard_ids[rows], kind="stable"))


def _build_path_cells(
    tree: Tree, tokens: Events, shard_ids: np.ndarray, first: int, num_shards: int
) -> dict:
    rows = _rows_by_shard(shard_ids, num_shards)
    offsets = run_offsets(shard_ids[rows])
    global_shard_ids = first + shard_ids[rows[offsets[:-1]]].astype(np.int32)
    return {
        "shard": global_shard_ids,
        **TokenPaths.to_cells(tree, *tokens, rows, offsets),
    }


class RoutedEvents(NamedTuple):
    """Deduplicated events sorted by shard, with shard offsets and each token's event index."""

    events: Events
    shards: np.ndarray
    offsets: np.ndarray
    places: np.ndarray

    def to_cells(self, tree: Tree) -> dict:
        return {"shard": self.shards, **self.events.to_cells(tree, self.offsets)}


def _route_events(tree: Tree, tokens: Events, num_shards: int) -> RoutedEvents:
    representatives = find_representative_rows(tokens.hashes(tree))
    rows = np.flatnonzero(representatives == np.arange(len(representatives)))
    salts = tree.seeds[tree.branch].take(tokens.states[rows]) * (
        tokens.names[rows] != ROOT
    )
    shard_ids = _hash_to_shard(tokens.words[rows] + salts, num_shards)
    order = np.argsort(shard_ids, kind="stable")
    rows = gather(rows, order)
    shard_ids = shard_ids[order]
    indices = np.empty(len(representatives), np.uint32)
    indices[rows], offsets = np.arange(len(rows), dtype=np.uint32), run_offsets(
        shard_ids
    )
    return RoutedEvents(
        tokens.take(rows),
        np.int32(shard_ids[offsets[:-1]]),
        offsets,
        gather(indices, representatives),
    )


def _count_shards(texts: DataFrame, model: Model, shard_range: range) -> DataFrame:
    """Compute counts for ``shard_range``, which must include all top-tree shards or none of them.

    A top-tree shard emits its final cell with a null ``block``. A subtree shard emits a block of
    its recurring contexts, plus lookup requests to the top-tree shards for their next words.
    """
    shared_tree = SharedModel(texts.sparkSession, model.tree)
    num_shards = model.shards
    num_subtree_shards = model.subtree_shards
    start = shard_range.start - num_shards
    end = shard_range.stop - num_shards

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared_tree.value
        for block in iter_text_blocks(batches):
            _, tokens, shard_ids = _walk_texts(tree, block["text"], num_subtree_shards)
            if shard_range.start == 0:
                routed = _route_events(tree, tokens, num_shards)
                counts = binary_array(
                    routed.offsets, np.bincount(routed.places).astype(np.uint32)
                )
                yield pa.record_batch({**routed.to_cells(tree), "counts": counts})
            shard_ids = np.where(
                (shard_ids >= start) & (shard_ids < end), shard_ids, num_subtree_shards
            )
            cells = _build_path_cells(
                tree, tokens, shard_ids, num_shards, num_subtree_shards
            )
            yield pa.record_batch(
                {**cells, "counts": pa.nulls(len(cells["shard"]), pa.binary())}
            )

    def merge_counts(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = shared_tree.value
        parts = []
        num_pending = 0
        for batch in batches:
            if parts and num_pending > max(_EVENTS_PER_MERGE, len(parts[0][1])):
                parts = [_merge_event_counts(tree, parts)]
                num_pending = 0
            parts.append(
                (
                    Events.from_cells(tree, batch),
                    concat_cells(batch["counts"], np.uint32),
                )
            )
            num_pending += len(parts[-1][1])
        columns = NextWordCounts.columns(
            len(tree.depth), *_with_ancestors(tree, *_merge_event_counts(tree, parts))
        )
        yield _single_cell_batch(pack_arrays(*columns), shard=shard)

    def count_subtrees(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = shared_tree.value
        paths = TokenPaths(tree, pa.Table.from_batches(batches))
        levels = find_recurring_contexts(tree, paths)
        rows = levels[0].rows
        tokens = Events(paths.words(rows), paths.names[rows], paths.states[rows])
        routed = _route_events(tree, tokens, num_shards)
        block_cell = pack_arrays(
            routed.events.names,
            routed.events.states,
            *count_levels(levels, routed.places),
        )
        pa.default_memory_pool().release_unused()
        yield _single_cell_batch(block_cell, block=shard)
        yield _build_request_batch(shard, routed.to_cells(tree))

    def count_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        yield from (merge_counts if shard < num_shards else count_subtrees)(
            shard, batches
        )

    cells = texts.mapInArrow(
        route_to_shards, "shard int, cell binary, extra binary, counts binary"
    )
    return (
        cells.repartitionById(len(shard_range), "shard")
        .groupBy("shard")
        .applyInArrow(count_shard, _CELLS_SCHEMA)
    )


def _merge_event_counts(
    tree: Tree, parts: list[tuple[Events, np.ndarray]]
) -> tuple[Events, np.ndarray]:
    """Merge partial counts, summing them per distinct event."""
    all_events, all_counts = zip(*parts)
    events = Events(*map(np.concatenate, zip(*all_events)))
    unique_rows, group_ids = group(events.hashes(tree))
    return events.take(unique_rows), np.bincount(
        group_ids, np.concatenate(all_counts)
    ).astype(np.int64)


def _with_ancestors(tree: Tree, events: Events, counts: np.ndarray) -> list[np.ndarray]:
    """Return states, words and counts, with each event repeated for every suffix of its context."""
    states, words = events.states, events.words
    parts = [(states, words, counts)]
    while len(non_root := np.flatnonzero(states != ROOT)):
        states = tree.parent[states[non_root]]
        words = words[non_root]
        counts = counts[non_root]
        parts.append((states, words, counts))
    return list(map(np.concatenate, zip(*parts)))


def _sum_by_state(
    tree: Tree,
    counts: DataFrame,
    metric_fn: Callable[[ShardCounts, Events, np.ndarray], list[np.ndarray]],
    metric_names: list[str],
) -> list[np.ndarray]:
    """Apply ``metric_fn`` to each shard's events and sum the results by state across all shards."""
    shared_tree = SharedModel(counts.sparkSession, tree)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(metric_names), len(shared_tree.value.depth)))
        for cell in (cell for batch in batches for cell in batch["cell"]):
            shard = ShardCounts(shared_tree.value, cell.as_py())
            events, event_counts = shard.counted_events()
            metrics = metric_fn(shard, events, event_counts)
            sums += [
                np.bincount(events.states, values, sums.shape[1]) for values in metrics
            ]
        states = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([states, *sums[:, states]], ["state", *metric_names])

    schema = ", ".join(["state long", *[f"`{name}` double" for name in metric_names]])
    collected = (
        counts.mapInArrow(compute_partial_sums, schema)
        .groupBy("state")
        .sum(*metric_names)
        .toArrow()
    )
    sums = np.zeros((len(metric_names), len(tree.depth)))
    sums[:, collected["state"].to_numpy()] = [
        column.to_numpy() for column in collected.columns[1:]
    ]
    return list(sums)


def _with_totals(tree: Tree, counts: DataFrame) -> Tree:
    def compute_count_metrics(
        _: ShardCounts, events: Events, event_counts: np.ndarray
    ) -> list[np.ndarray]:
        return [event_counts, (events.names == ROOT) | (events.states != ROOT)]

    total, distinct = _sum_by_state(
        tree, counts, compute_count_metrics, ["total", "distinct"]
    )
    # A frequent word appears under the root in multiple shards, so count it once here instead.
    distinct[ROOT] += np.count_nonzero(tree.depth == 1)
    return replace(
        tree, total=total.astype(np.int64), distinct=distinct.astype(np.int64)
    )


def _build_request_batch(block: int, cells: dict) -> pa.RecordBatch:
    return pa.record_batch({"block": np.full(len(cells["shard"]), block), **cells})


def _single_cell_batch(
    cell: bytes, block: int | None = None, shard: int | None = None
) -> pa.RecordBatch:
    """Build a one-row batch for a shard's final cell or the cell of a block awaiting responses."""
    key_columns = {
        "block": pa.array([block], pa.int64()),
        "shard": pa.array([shard], pa.int32()),
    }
    return pa.record_batch({**key_columns, "cell": [cell], "extra": [b""]})


def _cell_row_offsets(cells: pa.Array, row_bytes: int) -> np.ndarray:
    """Return the starting row of each cell of fixed-width rows, followed by the total row count."""
    return sizes_to_offsets(pc.binary_length(cells).to_numpy() // row_bytes)


def _process_shard_requests(
    cells: DataFrame,
    num_partitions: int,
    load_handler: Callable[[int], Callable[[pa.RecordBatch], list[pa.Array]]],
) -> DataFrame:
    """Replace each request with its response, using the shard's handler from ``load_handler``.

    Cells with a null ``shard`` pass through unchanged.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        loaded_shard_id, handler = None, None
        for batch in batches:
            for start, end in pairwise(
                run_offsets(batch["shard"].fill_null(-1).to_numpy())
            ):
                requests = batch[start:end]
                shard_id = batch["shard"][start].as_py()
                if shard_id is None:
                    yield requests
                    continue
                if shard_id != loaded_shard_id:
                    loaded_shard_id = shard_id
                    handler = load_handler(shard_id)
                yield pa.record_batch(
                    [*requests.columns[:2], *handler(requests)], batch.schema.names
                )

    by_shard = cells.repartitionById(
        num_partitions, F.coalesce("shard", F.pmod(F.hash("block"), num_partitions))
    )
    return by_shard.sortWithinPartitions("shard").mapInArrow(
        process_partition, _CELLS_SCHEMA
    )


def _select_retained_contexts(model: Model, cells: DataFrame) -> DataFrame:
    """Prune the candidate contexts of the given subtree shards and return those retained per shard.

    A shard's ``stems`` are the top-tree states that its retained subtrees are attached to.
    """
    shared_tree = SharedModel(cells.sparkSession, model.tree)
    counts = model.counts

    def load_handler(shard_id: int) -> Callable[[pa.RecordBatch], list[pa.Array]]:
        tree = shared_tree.value
        shard = ShardCounts(shared_tree.value, counts.read(shard_id))

        def handle_requests(cells: pa.RecordBatch) -> list[pa.Array]:
            _, probabilities = shard.predict(Events.from_cells(tree, cells), left_out=1)
            offsets = _cell_row_offsets(cells["cell"], 2 * tree.name_type.itemsize)
            return [binary_array(offsets, probabilities), cells["extra"]]

        return handle_requests

    def prune_shard(key: tuple, cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("shard")
        word_ids, states, *columns = unpack_arrays(cells["cell"][-1].as_py())
        probabilities = concat_cells(cells["cell"][:-1], float)
        rare_hashes = concat_cells(cells["extra"], np.uint64)
        events = Events.of_names(shared_tree.value, word_ids, states, rare_hashes)
        cell, retained = prune_subtrees(
            shared_tree.value, columns, events.words, probabilities
        )
        stems = np.flatnonzero(np.bincount(events.states[retained]))
        pa.default_memory_pool().release_unused()
        return pa.table(
            {"shard": np.int32([key[0].as_py()]), "cell": [cell], "stems": [stems]}
        )

    responses = _process_shard_requests(
        cells.filter("shard IS NOT NULL"), model.shards, load_handler
    )
    blocks = responses.union(cells.filter("shard IS NULL")).groupBy("block")
    return blocks.applyInArrow(prune_shard, "shard int, cell binary, stems array<long>")


def _prune_tree(tree: Tree, counts: DataFrame, stems: np.ndarray) -> Tree:
    """Retain ``stems``, the contexts that diverge from their parents, and all their suffixes.

    Kullback-Leibler divergence is computed with a leave-one-out estimate. The plug-in estimate
    would retain every context, because it overestimates divergence on sparse samples.
    """

    def compute_gain(
        shard: ShardCounts, events: Events, event_counts: np.ndarray
    ) -> list[np.ndarray]:
        parent_events = events._replace(states=shard.tree.parent[events.states])
        ratio = (
            shard.predict(events, left_out=1)[1]
            / shard.predict(parent_events, left_out=1)[1]
        )
        return [event_counts * np.log(ratio)]

    (gain,) = _sum_by_state(tree, counts, compute_gain, ["gain"])
    is_retained = gain >= tree.settings.min_divergence * tree.total
    is_retained[stems] = True
    longest_suffix = np.arange(len(is_retained))
    for _ in range(tree.settings.max_depth):
        is_retained[tree.parent[is_retained]] = True
    for _ in range(tree.settings.max_depth):
        longest_suffix = np.where(
            is_retained[longest_suffix], longest_suffix, tree.parent[longest_suffix]
        )
    return replace(tree, longest_kept=narrow(longest_suffix))


def score(model: Model, docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two scores per row.

    ``score`` is the text's log10 probability under the full tree, and ``base_score`` uses only the
    root (unigram) model. A null or empty text counts as one token. Duplicate rows and rows with
    null IDs are all scored, and long texts are not truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    spark = docs.sparkSession
    text_bytes = F.octet_length("text")
    total_bytes = docs.agg(F.sum(text_bytes)).first()[0] or 0
    num_slices = min(1 + total_bytes // _BYTES_PER_SLICE, _MOST_SLICES)
    slice_col = F.pmod(F.xxhash64("doc_id", text_bytes), F.lit(num_slices))
    shared_tree = SharedModel(spark, model.tree)
    scores = []
    for slice_id in range(num_slices):
        # Layouts and responses must use the same block boundaries, even if a task is retried.
        with short_lived_shuffles(spark), unmixed_retries(spark):
            texts = select_id_and_text(docs.filter(slice_col == slice_id))
            scores.append(materialize(_score_slice(model, shared_tree, texts)))
    return reduce(DataFrame.union, scores)


def _score_slice(
    model: Model, shared_tree: SharedModel[Tree], texts: DataFrame
) -> DataFrame:
    num_shards = model.shards
    num_subtree_shards = model.subtree_shards
    counts, subtrees = model.counts, model.subtrees

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared_tree.value
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(iter_text_blocks(batches), first_block_id):
            n_tokens, tokens, shard_ids = _walk_texts(
                tree, block["text"], num_subtree_shards
            )
            events = tokens._replace(states=tree.longest_kept.take(tokens.states))
            routed = _route_events(tree, events, num_shards)
            yield _single_cell_batch(
                _pack_block_layout(block["doc_id"], n_tokens, routed.places, shard_ids),
                block=block_id,
            )
            yield _build_request_batch(block_id, routed.to_cells(tree))
            yield _build_request_batch(
                block_id,
                _build_path_cells(
                    tree, tokens, shard_ids, num_shards, num_subtree_shards
                ),
            )

    def load_handler(shard_id: int) -> Callable[[pa.RecordBatch], list[pa.Array]]:
        tree = shared_tree.value
        cell = (counts if shard_id < num_shards else subtrees).read(shard_id)
        shard = (ShardCounts if shard_id < num_shards else Subtrees)(tree, cell)

        def handle_count_requests(cells: pa.RecordBatch) -> list[pa.Array]:
            word_counts, probabilities = shard.predict(Events.from_cells(tree, cells))
            offsets = _cell_row_offsets(cells["cell"], 2 * tree.name_type.itemsize)
            columns = np.float32(np.log10(probabilities)), word_counts.astype(
                tree.count_type
            )
            return [binary_array(offsets, column) for column in columns]

        def handle_subtree_requests(cells: pa.RecordBatch) -> list[pa.Array]:
            probability, weight = shard.predict(TokenPaths(tree, cells))
            offsets = _cell_row_offsets(
                cells["cell"], tree.path_width * tree.name_type.itemsize
            )
            in_subtree = (probability != 0) | (weight != 1)
            rows = np.flatnonzero(in_subtree)
            # Use log space to preserve the precision of probabilities close to 1.
            with np.errstate(divide="ignore"):
                pairs = np.stack(
                    [np.log10(probability[rows]), weight[rows]], 1, dtype=np.float32
                )
            extra = binary_array(2 * rows.searchsorted(offsets), pairs.ravel())
            return [binary_array(offsets, in_subtree), extra]

        return (
            handle_count_requests if shard_id < num_shards else handle_subtree_requests
        )

    def aggregate_scores(cells: pa.Table) -> pa.Table:
        tree = shared_tree.value
        cells = cells.sort_by("shard")
        doc_ids, has_id, n_tokens, event_indices, shard_ids = unpack_arrays(
            cells["cell"][-1].as_py()
        )
        split = pc.sum(pc.less(cells["shard"], num_shards)).as_py()
        event_indices = event_indices.astype(np.int64)
        count_responses = cells[:split]
        subtree_responses = cells[split:-1]
        word_counts = concat_cells(count_responses["extra"], tree.count_type)
        log_probs = gather(
            concat_cells(count_responses["cell"], np.float32), event_indices
        ).astype(np.float64)
        if subtree_responses.num_rows:
            in_subtree = concat_cells(subtree_responses["cell"], bool)
            pairs = concat_cells(subtree_responses["extra"], np.float32).astype(
                np.float64
            )
            rows = _rows_by_shard(shard_ids, num_subtree_shards).compress(in_subtree)
            subtree_probs = np.exp(np.log(10) * pairs[::2])
            backoff_probs = np.exp(np.log(10) * gather(log_probs, rows))
            log_probs[rows] = np.log10(subtree_probs + pairs[1::2] * backoff_probs)
        token_metrics = {
            "n_known": gather(word_counts > 0, event_indices).astype(np.int64),
            "base_score": gather(np.log10(tree.base(word_counts)), event_indices),
            "score": log_probs,
        }
        starts = sizes_to_offsets(n_tokens)[:-1]
        columns = {
            name: np.add.reduceat(values, starts)
            for name, values in token_metrics.items()
        }
        nullable_ids = pa.array(doc_ids, mask=~has_id)
        return pa.table({"doc_id": nullable_ids, "n_tokens": n_tokens, **columns})

    blocks = _process_shard_requests(
        texts.mapInArrow(build_requests, _CELLS_SCHEMA), num_shards, load_handler
    )
    return blocks.groupBy("block").applyInArrow(aggregate_scores, _SCORES_SCHEMA)


def _pack_block_layout(
    doc_ids: pa.Array,
    lengths: np.ndarray,
    event_indices: np.ndarray,
    shard_ids: np.ndarray,
) -> bytes:
    """Serialize the document IDs and lengths, and each token's event index and subtree shard ID."""
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return pack_arrays(
        doc_ids.fill_null(0).to_numpy(),
        has_id,
        lengths,
        narrow(event_indices),
        shard_ids,
    )
