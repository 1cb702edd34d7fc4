"""Vectorized 64-bit hashing of words and word sequences over a block of texts.

Two distinct words collide with a probability of about 2**-64, which operators treat as negligible.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterloom.llm.batches import sizes_to_offsets, concat_ranges, raw_bytes

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """Word hashes and byte sizes. The words of text ``i`` span ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all others."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_bits(left * _GOLDEN + right)


def hash_words(texts: pa.Array) -> WordHashes:
    """Tokenize on ASCII whitespace and hash each word. ``texts`` must not contain nulls."""
    offsets, data = raw_bytes(texts)
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    inside_word = is_word_byte[:-1] & is_word_byte[1:]
    inside_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~inside_word)
    sizes = np.flatnonzero(is_word_byte[:-1] & ~inside_word) - starts
    return WordHashes(
        np.searchsorted(starts, offsets), _hash_spans(data, starts, sizes), sizes
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks, combining each chunk with the span's remaining byte count."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return combine_hashes(remaining_bytes.view(np.uint64), chunks)

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    span_ids = np.repeat(long_spans, tail_counts)
    tail_hashes = hash_chunks(
        starts[span_ids] + chunk_offsets, sizes[span_ids] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes
