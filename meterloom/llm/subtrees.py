"""Build, prune and query the subtrees below a suffix tree's frequent contexts, per shard.

Each subtree is rooted at an infrequent context whose parent is frequent. All its occurrences are
partitioned to one shard, which can therefore count and test every context in it exactly. Subtree
size is bounded, since the root of a large subtree would be frequent. The subtree roots form a
shard's level 0, their children level 1, and so on.
"""

from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa

from meterloom.llm.batches import binary_array
from meterloom.llm.cells import concat_cells, pack_arrays, unpack_arrays
from meterloom.llm.counting import (
    NextWordCounts,
    SortedHashIndex,
    distinct_keys,
    gather,
    narrow,
    find_representative_rows,
    sort_keys,
)
from meterloom.llm.words import mix_bits

if TYPE_CHECKING:
    from meterloom.llm.suffix_tree import Tree

BOUNDARY = np.uint64(1)
ROOT = 0


def extend(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each context extended by one preceding word.

    The root hashes to 0, so a single-word context has the same hash as its word.
    """
    return mix_bits(context_hashes) + word_hashes


class TokenPaths:
    """Tokens with their state (longest frequent preceding context) and preceding words.

    Each token is a row of IDs: the token, its state, and the words two or more positions before it.
    The state implies the immediately preceding word, unless it is the root. Frequent words have
    small integer IDs, so only words with the ID ``ROOT`` are stored as full hashes, in ``extra``.
    """

    def __init__(self, tree: "Tree", cells: pa.RecordBatch | pa.Table):
        self._tree = tree
        self._names = concat_cells(cells["cell"], tree.name_type)
        self._rare = np.append(np.uint64(0), concat_cells(cells["extra"], np.uint64))
        self._rare_places = np.cumsum(self._names == ROOT, dtype=np.uint32)
        self.names = self._names[:: tree.path_width]
        self.states = self._names[1 :: tree.path_width]

    @staticmethod
    def to_cells(
        tree: "Tree",
        tokens: np.ndarray,
        word_ids: np.ndarray,
        states: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
    ) -> dict[str, pa.Array]:
        """Serialize the paths of a batch's selected ``rows`` into cells split at ``offsets``."""
        width = tree.path_width
        paths = np.empty((len(tokens), width), tree.name_type)
        for lag in range(width):
            paths[:, lag] = states if lag == 1 else np.roll(word_ids, lag)
        paths = paths.take(rows, axis=0).ravel()
        rare_idx = np.flatnonzero(paths == ROOT)
        # Within a row, each successive column is one word earlier in the text.
        positions = (
            gather(rows + np.arange(0, len(paths), width), rare_idx // width) - rare_idx
        )
        extra = binary_array(
            rare_idx.searchsorted(offsets * width), gather(tokens, positions)
        )
        return {"cell": binary_array(offsets * width, paths), "extra": extra}

    def words(self, rows: np.ndarray, lag: np.ndarray | int = 0) -> np.ndarray:
        """Return the hashes of the tokens at ``rows``, or of the words ``lag`` positions earlier."""
        positions = rows * self._tree.path_width + lag
        word_ids = gather(self._names, positions)
        rare_idx = gather(self._rare_places, positions)
        frequent_hashes = gather(self._tree.hashes, word_ids)
        return np.where(word_ids == ROOT, gather(self._rare, rare_idx), frequent_hashes)


class ContextLevel(NamedTuple):
    """One subtree level. ``contexts`` maps each of ``rows`` to an index in the sorted ``hashes``."""

    hashes: np.ndarray
    rows: np.ndarray
    contexts: np.ndarray


def find_recurring_contexts(tree: "Tree", paths: TokenPaths) -> list[ContextLevel]:
    """Return the contexts that occur at least twice in a shard's training paths, by level."""
    rows, levels = np.arange(len(paths.states)), []
    seeds = gather(tree.seeds, paths.states)
    depths = gather(narrow(tree.depth + 1), paths.states)
    for _ in range(tree.settings.max_depth):
        first_words = paths.words(rows, depths)
        hashes = seeds + first_words
        has_duplicates = np.zeros(len(rows), bool)
        representatives = find_representative_rows(hashes)
        has_duplicates[
            representatives.compress(representatives != np.arange(len(rows)))
        ] = True
        distinct_idx = np.flatnonzero(has_duplicates)
        recurring_idx = np.flatnonzero(gather(has_duplicates, representatives))
        (sorted_hashes, order), context_ids = sort_keys(hashes[distinct_idx]), np.empty(
            len(rows), np.uint32
        )
        context_ids[gather(distinct_idx, order)] = np.arange(
            len(sorted_hashes), dtype=np.uint32
        )
        levels.append(
            ContextLevel(
                sorted_hashes,
                rows[recurring_idx],
                gather(context_ids, representatives[recurring_idx]),
            )
        )
        active = recurring_idx.compress(
            ((first_words != BOUNDARY) & (depths < tree.settings.max_depth))[
                recurring_idx
            ]
        )
        rows = rows[active]
        seeds = mix_bits(hashes[active])
        depths = depths[active].astype(np.int64) + 1
    return levels


def count_levels(
    levels: list[ContextLevel], top_events: np.ndarray
) -> list[np.ndarray]:
    """Count the events, or (context, next word) pairs, at each level.

    An event's parent is the same word following the parent context. ``top_events`` holds the parent
    event IDs for the rows of level 0. Returns four columns per level: context hashes, number of
    events per context, parent event IDs and event counts.
    """
    events = np.empty(levels[0].rows.max(initial=0) + 1, np.int64)
    columns = []
    events[levels[0].rows] = top_events
    for hashes, rows, contexts in levels:
        parents = events[rows]
        bits = int(parents.max(initial=0)).bit_length()
        keys, event_ids = distinct_keys(contexts.astype(np.int64) << bits | parents)
        events[rows] = event_ids
        event_stats = (
            np.bincount(keys >> bits),
            keys & (1 << bits) - 1,
            np.bincount(event_ids),
        )
        columns += [hashes, *map(narrow, event_stats)]
    return columns


def prune_subtrees(
    tree: "Tree", columns: list[np.ndarray], words: np.ndarray, probs: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Prune a shard's contexts below ``min_divergence``, keeping ancestors of retained contexts.

    ``words`` and ``probs`` hold each top event's word and leave-one-out probability. Returns the
    retained contexts serialized as a cell, and the IDs of the top events they descend from.
    """
    settings = tree.settings
    top_events = np.arange(len(words))
    levels = []
    for start in range(0, len(columns), 4):
        hashes, *event_stats = columns[start : start + 4]
        num_distinct, parents, counts = (
            column.astype(np.int64) for column in event_stats
        )
        contexts = np.repeat(np.arange(len(hashes)), num_distinct)
        total = np.bincount(contexts, counts)
        loo_counts = counts - 1
        parent_probs = probs[parents]
        backoff_mass = settings.strength + settings.discount * (
            num_distinct[contexts] - (loo_counts == 0)
        )
        mass = (
            np.maximum(loo_counts - settings.discount, 0) + backoff_mass * parent_probs
        )
        probs = mass / (total[contexts] - 1 + settings.strength)
        top_events = top_events[parents]
        gain = np.bincount(contexts, counts * np.log(probs / parent_probs))
        keep = gain >= settings.min_divergence * total
        levels.append(
            (keep, hashes, num_distinct, contexts, parents, top_events, counts)
        )

    retained = []
    required_events = np.empty(0, np.int64)
    while levels:
        keep, hashes, num_distinct, contexts, parents, top_events, counts = levels.pop()
        keep[contexts[required_events]] = True
        keep, events = np.flatnonzero(keep), np.flatnonzero(keep[contexts])
        required_events = parents[events]
        context_columns = [len(keep)], hashes[keep], num_distinct[keep]
        retained.append((*context_columns, top_events[events], counts[events]))
    sizes, hashes, num_distinct, top_events, counts = map(
        np.concatenate, zip(*reversed(retained))
    )
    contexts = np.repeat(np.arange(len(hashes)), num_distinct)
    next_words = NextWordCounts.columns(
        len(hashes), contexts, gather(words, top_events), counts
    )
    return pack_arrays(hashes, sizes, *next_words), required_events


class Subtrees:
    """One shard's retained contexts, indexed by level, with their next-word counts."""

    def __init__(self, tree: "Tree", cell: bytes | None):
        self.tree, self.levels = tree, 0
        if cell is not None:
            hashes, sizes, *next_words = unpack_arrays(cell)
            self.levels = len(sizes)
            self.contexts = SortedHashIndex(hashes, sizes, room=2)
            self.next_words = NextWordCounts(*next_words)
            self.total = self.next_words.totals()

    def predict(self, paths: TokenPaths) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability from the subtrees and the backoff weight for its state."""
        tree = self.tree
        settings = self.tree.settings
        rows = np.arange(len(paths.states))
        seeds = gather(tree.seeds, paths.states)
        depths = gather(tree.depth + 1, paths.states)
        probs = np.zeros(len(rows))
        weights = np.ones(len(rows))
        for level in range(self.levels):
            first_words = paths.words(rows, depths)
            hashes = seeds + first_words
            contexts = self.contexts.find(level, hashes)
            matched = np.flatnonzero(contexts >= 0)
            rows, contexts = rows[matched], contexts[matched]
            count = self.next_words.count(contexts, paths.words(rows))
            num_distinct = gather(self.next_words.distinct, contexts).astype(float)
            normalizer = 1 / (
                gather(self.total, contexts).astype(float) + settings.strength
            )
            backoff_weights = normalizer * (
                settings.strength + settings.discount * num_distinct
            )
            discounted_probs = normalizer * np.maximum(count - settings.discount, 0)
            probs[rows] = discounted_probs + backoff_weights * probs[rows]
            weights[rows] *= backoff_weights
            active = np.flatnonzero(
                ((first_words != BOUNDARY) & (depths < settings.max_depth))[matched]
            )
            rows = rows[active]
            seeds = mix_bits(hashes[matched[active]])
            depths = depths[matched[active]] + 1
        return probs, weights
