"""Tests for bucketed top-k search against brute-force inner products in exact integer arithmetic."""

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm import queries, top_k
from tests.comparison import assert_rows, evaluate_column_function, collect_rows

SMALL_SETTINGS = top_k.Settings(
    task_components=240, bucket_vectors=16, least_bucket_vectors=2
)


def compute_reference_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(map(mul, query, v)), i) for i, v in candidate_rows if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.selectExpr("*", "'x' AS norm", "'x' AS shard", "'x' AS rank")


def generate_clustered_vectors(count, norm_sigma=1.0):
    """Generate vectors with log-normal norms, clustered by direction so coordinate pruning applies."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 6))
    directions = centroids[np.arange(count) % 8] + rng.normal(0, 0.05, (count, 6))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (
        (100 * directions * rng.lognormal(0, norm_sigma, (count, 1)))
        .astype(int)
        .tolist()
    )


@pytest.mark.parametrize("settings", [top_k.Settings(), SMALL_SETTINGS])
def test_results_are_exact_with_ties_zeros_and_invalid_rows(
    spark, small_tasks, settings
):
    edge_cases = [
        [0] * 6,
        [],
        [5],
        [2**30, 2**30 - 1],
        [2**30 - 1, 2**30],
        [-1, 0, 0, 0, 0, 0, 9],
    ]
    valid_rows = list(
        enumerate(
            [
                *generate_clustered_vectors(200),
                *[[40, 40, 40, -40, 0, 1]] * 100,
                *edge_cases,
            ]
        )
    )
    invalid_rows = [
        (None, [1]),
        (900, None),
        (901, [1, None]),
        (902, [2**31, 2**31]),
        (0, [10**6]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows + valid_rows[:3])
    query_df = vectors_df.filter("vec_id % 3 = 0 OR vec_id >= 300")
    expected = compute_reference_top_k(
        [row for row in valid_rows if row[0] % 3 == 0 or row[0] >= 300], valid_rows, 5
    )
    assert_rows(top_k.top_k_inner_products(query_df, vectors_df, 5, settings), expected)


def test_fewer_candidates_than_k_and_only_negative_scores(spark):
    rows = [(1, [3, 0]), (2, [-1, -1]), (3, [-9, 2])]
    vectors_df = create_vectors_df(spark, rows)
    assert_rows(
        top_k.top_k_inner_products(vectors_df, vectors_df, 5),
        compute_reference_top_k(rows, rows, 5),
    )


@pytest.mark.parametrize("lengths", [0.0, 1.5])
def test_pruning_skips_most_inner_products(monkeypatch, lengths):
    """Equal norms allow only coordinate pruning; varied norms exercise norm-based pruning."""
    rows = sorted(
        generate_clustered_vectors(1600, lengths),
        key=lambda vector: -math.hypot(*vector),
    )
    ids = range(len(rows))
    thresholds = [top_k._NO_SCORE] * len(rows)
    norms = [math.hypot(*vector) for vector in rows]
    table = pa.table(
        {"vec_id": ids, "place": ids, "vector": rows, "norm": norms, "bar": thresholds}
    )
    product_counts = []
    original_verify = top_k._TopKAccumulator.verify

    def count_and_verify(accumulator, query_indices, candidates):
        product_counts.append(len(query_indices) * len(candidates.ids))
        original_verify(accumulator, query_indices, candidates)

    monkeypatch.setattr(top_k._TopKAccumulator, "verify", count_and_verify)
    hits = top_k._search_tile(table[:40], table, 3, top_k.Settings(bucket_vectors=100))
    expected = compute_reference_top_k(
        list(enumerate(rows))[:40], list(enumerate(rows)), 3
    )
    assert list(zip(*hits.to_pydict().values())) == [
        (q, i, score) for q, _, i, score in expected
    ]
    assert sum(product_counts) < 0.3 * 40 * len(rows)


def test_quantize_returns_null_for_non_finite_or_overflowing_components(spark):
    values = [[0.5, -0.001], [math.nan, math.inf, 1e30, None], None]
    actual = evaluate_column_function(
        spark, lambda vector: top_k.quantize(vector, 256), values, "array<float>"
    )
    assert actual == [[128, -1], [None] * 4, None]


def test_sample_results_match_brute_force(spark, sample_dir):
    embeddings_df = queries.read_corpus_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    rows = [
        (i, [math.floor(256 * x) for x in vector])
        for i, vector in collect_rows(embeddings_df)
    ]
    expected = compute_reference_top_k(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )
    assert_rows(queries.top_inner_products(spark, sample_dir), expected)
