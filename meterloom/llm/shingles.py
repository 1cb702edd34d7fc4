"""Word shingle sets, MinHash signatures and exact Jaccard similarity for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterloom.llm.batches import (
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from meterloom.llm.words import combine_hashes, mix_bits, hash_words

_SHINGLES_IN_CACHE = 1 << 16
_SHINGLES_PER_BATCH = 1 << 21


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, deduplicated shingle hashes of each lowercased text.

    Texts with fewer than ``width`` words, including empty texts, are padded to a single shingle.
    """
    offsets, words, _ = hash_words(pc.utf8_lower(texts))
    padding = np.maximum(width - np.diff(offsets), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 1)
    offsets = offsets + sizes_to_offsets(padding)
    shingles = words[: len(words) - width + 1]
    for shift in range(1, width):
        shingles = combine_hashes(shingles, words[shift : shift + len(shingles)])
    sizes = np.diff(offsets) - width + 1
    shingles = shingles[concat_ranges(offsets[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_first[offsets[:-1]] = True
    return sizes_to_offsets(is_first)[offsets], shingles[is_first]


def minhash(offsets: np.ndarray, shingles: np.ndarray, num_perm: int) -> np.ndarray:
    """Compute MinHash signatures, keeping the low 16 bits of each permutation's minimum."""
    multipliers = (
        mix_bits(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.empty((len(offsets) - 1, num_perm), np.uint16)
    for batch in slice_by_size(offsets, _SHINGLES_IN_CACHE):
        elements = shingles[offsets[batch.start] : offsets[batch.stop]].astype(
            np.uint32
        )
        starts = offsets[batch] - offsets[batch.start]
        permuted = np.empty_like(elements)
        for perm_idx, multiplier in enumerate(multipliers):
            np.multiply(elements, multiplier, out=permuted)
            signatures[batch, perm_idx] = np.minimum.reduceat(permuted, starts)
    return signatures


def exact_jaccard(
    offsets: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of set pairs, which must be sorted by ``left``.

    Each set is first replaced by its symmetric difference with the elements found in most sets.
    This preserves pairwise Hamming distances and leaves few elements to compare for near-duplicates.
    """
    sizes = np.diff(offsets)
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    majority = np.flatnonzero(2 * counts > len(sizes))
    set_prefixes = np.arange(len(sizes)) << 32
    actual = np.repeat(set_prefixes, sizes) | codes
    expected = (set_prefixes[:, None] | majority).ravel()
    differences = np.setxor1d(actual, expected, assume_unique=True)
    starts = np.searchsorted(differences, set_prefixes)
    elements = differences & 0xFFFFFFFF
    lengths = np.diff(starts, append=len(elements))

    overlap = np.zeros(len(left), np.int64)
    in_left = np.zeros(len(counts), bool)
    batch_ids = sizes_to_offsets(lengths[right])[:-1] // _SHINGLES_PER_BATCH
    for start, end in pairwise(run_offsets(left, batch_ids).tolist()):
        left_set = elements[starts[left[start]] :][: lengths[left[start]]]
        right_ids = right[start:end]
        in_left[left_set] = True
        hits = sizes_to_offsets(
            in_left[elements[concat_ranges(starts[right_ids], lengths[right_ids])]]
        )
        overlap[start:end] = np.diff(hits[sizes_to_offsets(lengths[right_ids])])
        in_left[left_set] = False
    distance = lengths[left] + lengths[right] - 2 * overlap
    total_size = sizes[left] + sizes[right]
    return (total_size - distance) / (total_size + distance)
