"""Tests for the suffix tree against a dictionary-based reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterloom.llm import cells, queries, suffix_tree
from meterloom.llm.words import hash_words
from tests.comparison import collect_rows
from tests.llm.corpus import documents, build_edge_case_rows, generate_text

END_TOKEN = b" "


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def get_context_token_pairs(text, depth):
    history = [END_TOKEN, *tokenize(text)]
    return [
        (tuple(history[max(i - depth, 0) : i]), history[i])
        for i in range(1, len(history))
    ]


class ReferenceSuffixTree:
    """Reference model that treats every context seen at least twice as a candidate."""

    def __init__(self, texts, settings):
        self.settings = settings
        counts = defaultdict(Counter)
        for context, word in (
            pair
            for text in texts
            for pair in get_context_token_pairs(text, settings.max_depth)
        ):
            for start in range(len(context) + 1):
                counts[context[start:]][word] += 1
        self.counts = {
            context: word_counts
            for context, word_counts in counts.items()
            if word_counts.total() >= 2
        }
        self.totals = {
            context: word_counts.total() for context, word_counts in self.counts.items()
        }
        diverging = filter(self.diverges, self.counts.keys() - {()})
        self.kept = {
            context[i:] for context in diverging for i in range(len(context))
        } | {()}

    def diverges(self, context):
        gain = sum(
            count
            * math.log(
                self.chance(context, word, 1) / self.chance(context[1:], word, 1)
            )
            for word, count in self.counts[context].items()
        )
        return gain >= self.settings.min_divergence * self.totals[context]

    def chance(self, context, word, held_out_count=0):
        count = self.counts[context][word] - held_out_count
        total = self.totals[context]
        num_distinct = len(self.counts[context])
        if not context:
            return (count + 0.5) / (total + 0.5 * (num_distinct + 1))
        discount = self.settings.discount
        strength = self.settings.strength
        backoff_weight = strength + discount * (
            num_distinct - (held_out_count and not count)
        )
        backoff_prob = self.chance(context[1:], word, held_out_count)
        return (max(count - discount, 0) + backoff_weight * backoff_prob) / (
            total - held_out_count + strength
        )

    def scores(self, text):
        pairs = get_context_token_pairs(text, self.settings.max_depth)
        num_known = 0
        base_score = 0
        score = 0
        for context, word in pairs:
            while context not in self.kept:
                context = context[1:]
            num_known += word in self.counts[()]
            base_score += math.log10(self.chance((), word))
            score += math.log10(self.chance(context, word))
        return len(pairs), num_known, base_score, score


def generate_second_order_text(seed):
    """Generate text where the word after ``link`` depends only on the word before ``link``."""
    rng = random.Random(seed)
    return " ".join(f"in{n} link out{n}" for n in (rng.randrange(4) for _ in range(60)))


def test_scores_match_reference(spark, small_tasks):
    rows = build_edge_case_rows() + [
        (100 + seed, generate_second_order_text(seed)) for seed in range(20)
    ]
    unseen = [
        (500, generate_text(99, 300, 10**6)),
        (501, generate_second_order_text(99)),
        (502, "IN1 Link never"),
    ]
    model = suffix_tree.fit(documents(spark, rows))
    reference = ReferenceSuffixTree([text for _, text in rows], model.tree.settings)

    actual = collect_rows(suffix_tree.score(model, documents(spark, rows + unseen)))
    assert Counter(row[0] for row in actual) == Counter(i for i, _ in rows + unseen)
    for doc_id, *scores in actual:
        assert scores == pytest.approx(
            reference.scores(dict(rows + unseen)[doc_id]), rel=1e-6
        )
    assert (
        len(set(model.tree.longest_kept)) == len(reference.kept) < len(reference.counts)
    )
    assert (b"in1", b"link") in reference.kept
    assert model.train_tokens == reference.totals[()]


def test_min_share_bounds_tree_size_and_retains_frequent_contexts(spark, small_tasks):
    rows = [(seed, generate_text(seed, 500, 40)) for seed in range(30)]
    model = suffix_tree.fit(
        documents(spark, rows), suffix_tree.Settings(2, min_share=0.01)
    )
    context_counts = Counter(
        context[start:]
        for _, text in rows
        for context, _ in get_context_token_pairs(text, 2)
        for start in range(len(context))
    )
    shares = np.array(list(context_counts.values())) / model.train_tokens
    assert sum(shares >= 0.01) <= len(model.tree.depth) - 1 <= sum(shares >= 0.005)


@pytest.mark.parametrize("min_share", [0.02, 2.0])
def test_rare_contexts_are_retained_like_frequent_ones(
    spark, small_tasks, monkeypatch, min_share
):
    rows = build_edge_case_rows() + [
        (100 + seed, generate_second_order_text(seed)) for seed in range(20)
    ]
    rows += [(200 + seed, generate_text(seed % 7, 200, 300)) for seed in range(12)]
    unseen = [
        (500, generate_text(99, 300, 300)),
        (501, generate_second_order_text(99)),
        (502, "IN1 Link never"),
    ]
    total_bytes = sum(len((text or "").encode()) for _, text in rows + unseen)
    monkeypatch.setattr(
        suffix_tree, "_BYTES_PER_SLICE", total_bytes * 2 // 3, raising=False
    )
    model = suffix_tree.fit(
        documents(spark, rows), suffix_tree.Settings(min_share=min_share)
    )
    reference = ReferenceSuffixTree([text for _, text in rows], model.tree.settings)

    actual = collect_rows(suffix_tree.score(model, documents(spark, rows + unseen)))
    assert Counter(row[0] for row in actual) == Counter(i for i, _ in rows + unseen)
    for doc_id, *scores in actual:
        assert scores == pytest.approx(
            reference.scores(dict(rows + unseen)[doc_id]), rel=1e-6
        )
    assert len(model.tree.depth) < len(reference.kept)


def test_scores_are_independent_of_partitioning(spark):
    # "left" exceeds half of min_share overall, but only one row exceeds that threshold on its own.
    rows = [
        (n, "left right " * (1 if n else 4) + generate_text(n, 100, 10**6))
        for n in range(6)
    ]
    docs = documents(spark, rows)
    tree_settings = suffix_tree.Settings(min_share=0.02)
    single_partition_scores, multi_partition_scores = (
        np.array(
            sorted(
                collect_rows(
                    suffix_tree.score(suffix_tree.fit(train_df, tree_settings), docs)
                )
            )
        )
        for train_df in (
            docs.repartition(1),
            docs.repartitionById(6, F.col("doc_id").cast("int")),
        )
    )
    assert multi_partition_scores == pytest.approx(single_partition_scores, rel=1e-6)


@pytest.mark.parametrize(
    "chosen",
    [
        suffix_tree.Settings(max_depth=1, min_share=0.02),
        suffix_tree.Settings(max_depth=6, min_share=0.02, tokens_per_shard=100),
    ],
    ids=["one word of context", "more shards than a byte can number"],
)
def test_scores_match_reference_across_depths_and_shard_sizes(spark, chosen):
    rows = [
        (
            seed,
            generate_text(seed % 7, 200, 300) + " " + generate_second_order_text(seed),
        )
        for seed in range(12)
    ]
    eval_rows = [*rows, (500, generate_text(99, 300, 300)), (501, None)]
    model = suffix_tree.fit(documents(spark, rows), chosen)
    reference = ReferenceSuffixTree([text for _, text in rows], chosen)
    actual = sorted(collect_rows(suffix_tree.score(model, documents(spark, eval_rows))))
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows]
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)


def get_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_scoring_short_text_does_not_shuffle_model(spark):
    model = suffix_tree.fit(
        documents(spark, [(n, generate_text(n % 10, 5000)) for n in range(20)])
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        len(
            collect_rows(
                suffix_tree.score(model, documents(spark, [(1, generate_text(1, 20))]))
            )
        )
        == 1
    )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 20_000


def test_fit_scans_input_three_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(spark, [(n, generate_text(n, 100)) for n in range(10)]).select(
        "text"
    )
    suffix_tree.fit(docs.mapInArrow(count_rows, docs.schema))
    assert rows_read.value == 3 * 10


def test_empty_model_returns_zero_log_probability(spark):
    model = suffix_tree.fit(documents(spark, []))
    assert collect_rows(suffix_tree.score(model, documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0)
    ]


def test_contexts_improve_held_out_scores(spark, sample_dir):
    held_out_df = queries.suffix_tree_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.97 * base_score


@given(st.lists(st.text("ab \n\x0b\x1c\0é", max_size=40), max_size=6))
@settings(deadline=None, database=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    offsets, hashes, _ = hash_words(pa.array(["lead", *texts], pa.string())[1:])
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    all_words = [word for doc_words in words for word in doc_words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_pack_arrays_round_trip():
    columns = [
        np.arange(10**5) ** 2,
        np.empty(0, np.int32),
        np.float32([0.1]),
        np.array([True]),
    ]
    for unpacked, column in zip(
        cells.unpack_arrays(cells.pack_arrays(*columns)), columns, strict=True
    ):
        assert unpacked.dtype == column.dtype and np.array_equal(unpacked, column)


def test_cell_store_distinguishes_empty_shard_from_missing_table(spark):
    store = cells.ShardedCellStore(spark)
    with pytest.raises(FileNotFoundError):
        store.read(0)
    for rows in [(0, b"first")], [], [(2, b"second")]:
        store.append(spark.createDataFrame(rows, "shard int, cell binary"))
    assert [store.read(shard) for shard in range(3)] == [b"first", None, b"second"]
