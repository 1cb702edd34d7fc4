"""Group and look up 64-bit hashes within a block or shard.

Hashes are uniformly distributed, so their leading bits can serve as a slot index. A lookup takes
one or two memory accesses, compared with about twenty for an indirect sort or a binary search.
"""

import numpy as np

from meterloom.llm.batches import sizes_to_offsets, run_offsets
from meterloom.llm.words import mix_bits


def narrow(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def gather(values: np.ndarray, indices: np.ndarray | int) -> np.ndarray:
    """Return ``values[indices]`` with wraparound, which is faster than bounds checking."""
    return values.take(indices, mode="wrap")


def find_representative_rows(hashes: np.ndarray) -> np.ndarray:
    """Map each row to the index of one representative row shared by all rows with its hash."""
    bits = len(hashes).bit_length() + 1
    slots = (hashes >> 64 - bits).view(np.int64)
    table = np.empty(1 << bits, np.uint32)
    table[slots] = np.arange(len(hashes), dtype=np.uint32)
    rep_rows = gather(table, slots).astype(np.int64)
    if len(collisions := np.flatnonzero(gather(hashes, rep_rows) != hashes)):
        rep_rows[collisions] = collisions[
            find_representative_rows(mix_bits(hashes[collisions]))
        ]
    return rep_rows


def group(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct hash, and each row's group id (an index into those)."""
    rep_rows = find_representative_rows(hashes)
    group_ids = np.empty(len(hashes), np.uint32)
    unique_rows = np.flatnonzero(rep_rows == np.arange(len(hashes)))
    group_ids[unique_rows] = np.arange(len(unique_rows), dtype=np.uint32)
    return unique_rows, gather(group_ids, rep_rows).astype(np.int64)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative 64-bit keys in ascending order, with their original row indices."""
    row_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    # A direct sort is fastest, so replace the low bits of each key with its row index.
    packed = keys.view(np.uint64) << 64 - int(keys.max(initial=1)).bit_length()
    packed &= ~row_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= row_mask
    indices = packed.view(np.int64)
    keys = gather(keys, indices)
    if (keys[1:] < keys[:-1]).any():
        full_key_order = np.argsort(keys, kind="stable")
        return keys[full_key_order], indices[full_key_order]
    return keys, indices


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each input key to them."""
    keys, indices = sort_keys(keys)
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.uint32)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse[indices] = np.cumsum(is_first, dtype=np.uint32) - 1
    return keys.compress(is_first), inverse.astype(np.int64)


class SortedHashIndex:
    """Lookup index over consecutive runs of ascending hashes.

    ``room`` is the number of slots per hash. Higher values trade memory for faster lookups.
    """

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, room: int = 1):
        self.offsets = narrow(sizes_to_offsets(sizes))
        self._room = room
        self._hashes = hashes if len(hashes) else np.zeros(1, np.uint64)
        run_ids = np.cumsum(
            np.bincount(self.offsets[1:], minlength=len(hashes) + 1)[:-1]
        )
        slots = self._slots(run_ids, hashes)[0]
        slots += 1
        slot_counts = np.bincount(slots, minlength=room * len(hashes) + 1)
        self._first_of_slot = np.cumsum(slot_counts, out=slot_counts).astype(
            self.offsets.dtype
        )

    def find(
        self, run_ids: np.ndarray | int, hashes: np.ndarray, default: int = -1
    ) -> np.ndarray:
        """Look up each hash in its run and return its index, or ``default`` if not found."""
        slots, ends = self._slots(run_ids, hashes)
        indices = gather(self._first_of_slot, slots).astype(np.int64)
        probed = gather(self._hashes, indices)
        ends = np.broadcast_to(ends, len(hashes))
        active = np.flatnonzero(probed < hashes)
        while len(active):
            indices[active] = next_indices = indices[active] + 1
            probed[active] = next_hashes = gather(self._hashes, next_indices)
            active = active.compress(
                (next_hashes < hashes[active]) & (next_indices < ends[active])
            )
        return np.where((probed == hashes) & (indices < ends), indices, default)

    def _slots(
        self, run_ids: np.ndarray | int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's slot in its run, based on its leading bits, and the run end offset."""
        starts = gather(self.offsets, run_ids)
        ends = gather(self.offsets[1:], run_ids)
        slots = (hashes >> 38).view(np.int64)
        slots *= np.int64(self._room) * (ends - starts)
        slots >>= 26
        slots += np.int64(self._room) * starts
        return slots, ends


class NextWordCounts:
    """Next-word frequency table, keyed by context id and word hash."""

    def __init__(
        self,
        words: np.ndarray,
        distinct: np.ndarray,
        word_indices: np.ndarray,
        counts: np.ndarray,
    ):
        self.words = gather(words, word_indices)
        self.distinct = distinct
        self._counts = np.append(counts, counts.dtype.type(0))
        self.counts, self._index = self._counts[:-1], SortedHashIndex(
            self.words, distinct
        )

    @staticmethod
    def columns(
        size: int, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Build compact constructor arguments for ``size`` contexts, summing duplicate pairs."""
        words, word_indices = distinct_keys(words)
        bits = len(words).bit_length()
        keys, order = sort_keys(contexts << bits | word_indices)
        starts = run_offsets(keys)[:-1]
        keys = keys[starts]
        counts = np.add.reduceat(gather(counts, order), starts)
        distinct = np.bincount(keys >> bits, minlength=size)
        return words, narrow(distinct), narrow(keys & (1 << bits) - 1), narrow(counts)

    def totals(self) -> np.ndarray:
        """Return the total number of tokens that follow each context."""
        return narrow(
            np.diff(gather(sizes_to_offsets(self.counts), self._index.offsets))
        )

    def count(self, contexts: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        return gather(self._counts, self._index.find(contexts, words)).astype(np.int64)
