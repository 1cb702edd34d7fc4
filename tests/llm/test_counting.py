"""Test hash grouping and lookup against NumPy and plain Python reference results."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import counting

# Values at each end of the uint64 range share their high bits, so they collide in one slot.
HASHES = (
    st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@given(st.lists(HASHES, max_size=300))
@settings(deadline=None, database=None)
def test_groups_by_full_hash_value(values):
    hashes = np.array(values, np.uint64)
    unique_indices, inverse = counting.group(hashes)
    assert (
        len(unique_indices) == len(set(values))
        and hashes[unique_indices][inverse].tolist() == values
    )
    keys, inverse = counting.distinct_keys(hashes)
    assert keys.tolist() == sorted(set(values)) and keys[inverse].tolist() == values


@given(
    st.lists(st.tuples(st.integers(0, 3), HASHES), max_size=300),
    st.lists(HASHES, max_size=5),
)
@settings(deadline=None, database=None)
def test_counts_next_words_per_context(pairs, extra_words):
    contexts = np.int64([c for c, _ in pairs])
    words = [word for _, word in pairs]
    columns = counting.NextWordCounts.columns(
        4, contexts, np.uint64(words), np.full(len(pairs), 100)
    )
    counts = counting.NextWordCounts(*columns)
    expected = Counter(pairs)
    for context in range(4):
        actual = counts.count(
            np.full(len(words + extra_words), context), np.uint64(words + extra_words)
        )
        assert actual.tolist() == [
            100 * expected[context, word] for word in words + extra_words
        ]
    assert (
        counts.totals().tolist() == (100 * np.bincount(contexts, minlength=4)).tolist()
    )
