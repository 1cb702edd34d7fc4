"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from meterloom.llm import jaccard_join, queries
from meterloom.llm.jaccard_join import Settings
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import documents, build_edge_case_rows, generate_text


def shingles(text):
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def all_links(shingle_sets):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    scored_pairs = (
        (a, b, n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n))
        for a, b, n in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def compute_reference_clusters(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = all_links(shingle_sets)
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while any(cluster_ids[a] != cluster_ids[b] for a, b, _ in edges):
        for a, b, _ in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    canonical_ids = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    return [
        (
            i,
            cluster_ids[i],
            sum(i in edge[:2] for edge in edges),
            canonical_ids[shingle_sets[i]],
        )
        for i in shingle_sets
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Build duplicates, variants around the threshold, a transitive chain and boilerplate texts."""
    base_text = generate_text(50, 150, 10**6)
    chain_words = [f"w{i}" for i in range(400)]
    texts = [
        *[base_text] * 30,
        base_text.upper(),
        *(apply_random_edits(base_text, seed % 4, seed) for seed in range(60)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 200, 10)),
        *(
            f"{generate_text(60, 70)} {generate_text(seed, 30, 10**6)}"
            for seed in range(100, 140)
        ),
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    ids = random.Random(0).sample(range(100, 1000), len(texts))
    return build_edge_case_rows() + list(zip(ids, texts))


@pytest.mark.parametrize(
    "settings", [Settings(), Settings(crowd=3, block_texts=7, block_shingles=900)]
)
def test_clusters_and_edge_counts_are_exact_regardless_of_bucket_splits(
    spark, small_tasks, rows, settings
):
    clusters_df = jaccard_join.find_similarity_classes(documents(spark, rows), settings)
    assert_rows(clusters_df, compute_reference_clusters(rows))


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    base_text = generate_text(50, 150, 10**6)
    tile_counts = []
    original_prune = jaccard_join._prune

    def prune_spy(tiles_df, settings):
        tile_counts.append(tiles_df.count())
        return original_prune(tiles_df, settings)

    monkeypatch.setattr(jaccard_join, "_prune", prune_spy)
    docs_df = documents(
        spark, [(seed, apply_random_edits(base_text, 1, seed)) for seed in range(5000)]
    )
    clusters_df = jaccard_join.find_similarity_classes(docs_df)
    assert_rows(clusters_df, [(seed, 0, 4999, seed) for seed in range(5000)])
    assert tile_counts == [0]


def test_returns_each_similar_pair_of_distinct_texts_once(spark, rows):
    canonical_ids = {
        canonical_id for *_, canonical_id in compute_reference_clusters(rows)
    }
    expected_pairs = all_links(
        {doc_id: shingles(text) for doc_id, text in rows if doc_id in canonical_ids}
    )
    assert 0.8 in [jaccard for *_, jaccard in expected_pairs]
    assert_rows(jaccard_join.find_similar_pairs(documents(spark, rows)), expected_pairs)


def test_keeps_one_row_per_cluster_with_broadcast_disabled(spark, rows, monkeypatch):
    monkeypatch.setattr("meterloom.llm.sharing.BROADCAST_ROWS", -1)
    docs_df = documents(spark, [*rows, (5000, "one id"), (5000, "two texts")])
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    cluster_ids = {cluster_id for _, cluster_id, *_ in compute_reference_clusters(rows)}
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (*cluster_ids, None, 5000)],
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    tail = density[grid >= 0.8].sum() / density.sum()
    assert jaccard_join.probability_above_threshold(20, 32, 0.8) == pytest.approx(
        tail, rel=1e-5
    )


@pytest.mark.parametrize(("similarity", "share_kept"), [(0.2, 0), (0.4, 0), (0.8, 1)])
def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    similarity, share_kept
):
    signatures = (
        np.random.default_rng(0).random((20_001, Settings().values)) >= similarity
    )
    signatures[0], candidates = False, np.arange(1, 20_001)
    min_matches = jaccard_join.compute_min_matches(Settings())
    _, retained_candidates = jaccard_join.prune_candidate_pairs(
        signatures, min_matches, 0 * candidates, candidates
    )
    assert len(retained_candidates) == share_kept * len(candidates)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    assert_rows(
        queries.near_duplicate_classes(spark, sample_dir),
        compute_reference_clusters(collect_rows(docs_df)),
    )
