"""Test Order MinHash fingerprints against the exact per-entry collision probability."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from meterloom.llm import arrays
from meterloom.llm.order_minhash import (
    CHARACTER_SPLIT_PATTERN,
    Settings,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.comparison import evaluate_column_function, get_query_plan, collect_rows
from tests.llm.corpus import documents, build_edge_case_rows, generate_text


def compute_similarity_to_first(spark, texts, settings):
    docs_df = with_fingerprint(
        documents(spark, list(enumerate(texts))), settings=settings
    )
    first, *others = (
        fingerprint
        for _, fingerprint in sorted(
            collect_rows(docs_df.select("doc_id", "fingerprint"))
        )
    )
    return evaluate_column_function(
        spark, lambda other: fingerprint_similarity(F.lit(first), other), others
    )


def get_kmer_positions(text):
    words = text.split()
    occurrences = Counter()
    positions = {}
    for position, kmer in enumerate(zip(words, words[1:])):
        positions[kmer, occurrences[kmer]] = position
        occurrences[kmer] += 1
    return positions


def compute_collision_probability(left_text, right_text):
    """Return the fraction of k-mer occurrence pairs that appear in the same order in both texts."""
    left = get_kmer_positions(left_text)
    right = get_kmer_positions(right_text)
    shared_kmers = left.keys() & right.keys()
    union_size = len(left.keys() | right.keys())
    num_concordant = sum(
        (left[a] < left[b]) == (right[a] < right[b])
        for a, b in combinations(shared_kmers, 2)
    )
    return num_concordant / (union_size * (union_size - 1) / 2)


def test_similarity_reflects_overlap_order_and_repetition(spark):
    parts = [generate_text(seed, 50, 10**6) for seed in range(6)]
    text, reordered, overlapping = map(" ".join, (parts[:4], parts[3::-1], parts[2:]))
    others = [
        text,
        reordered,
        overlapping,
        f"{text} {text}",
        generate_text(9, 200, 10**6),
    ]
    similarities = compute_similarity_to_first(
        spark, [text, *others], Settings(rings=24, starts=32)
    )
    assert similarities == pytest.approx(
        [compute_collision_probability(text, other) for other in others], abs=0.06
    )
    assert similarities[0] == 1 and similarities[1] < 0.35


def test_character_tokenization_supports_scripts_without_spaces(spark):
    text = "".join(chr(0x4E00 + position * 7 % 900) for position in range(600))
    texts = [text, text[:300] + "。" + text[300:], text[::-1]]
    insertion_similarity, reversal_similarity = compute_similarity_to_first(
        spark, texts, Settings(CHARACTER_SPLIT_PATTERN, k=4)
    )
    assert insertion_similarity > 0.85 and reversal_similarity == 0


def test_fingerprinting_preserves_columns_and_is_deterministic_on_edge_cases(spark):
    docs_df = documents(spark, build_edge_case_rows())
    result_df = with_fingerprint(docs_df.withColumn("fingerprint", F.lit(0)))
    assert result_df.columns == [*docs_df.columns, "fingerprint"]
    actual = collect_rows(
        result_df.select(F.coalesce("text", F.lit("")), "fingerprint")
    )
    assert len(actual) == len(build_edge_case_rows()) and {
        len(fingerprint) for _, fingerprint in actual
    } == {512}
    assert len(set(actual)) == len({text for text, _ in actual})
    assert not any(
        node in get_query_plan(result_df)
        for node in ("Python", "Arrow", "hashpartitioning")
    )


def test_array_lower_bound_and_prefix_scan(spark):
    inputs = [[], [5], [1, 5, 5, 9], list(range(-40, 5)), list(range(6, 70))]
    lower_bounds = evaluate_column_function(
        spark, lambda v: arrays.lower_bound(v, F.lit(5)), inputs, "array<int>"
    )
    assert lower_bounds == [sum(value < 5 for value in values) for values in inputs]
    prefix_sums = evaluate_column_function(
        spark, lambda v: arrays.prefix_scan(v, lambda a, b: a + b), inputs, "array<int>"
    )
    assert prefix_sums == [
        [sum(values[: i + 1]) for i in range(len(values))] for values in inputs
    ]
