"""Test the quality classifier's held-out accuracy and its components against closed forms."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterloom.llm import quality, queries
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import documents, build_edge_case_rows, generate_text


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, brier_score = predictions_df.selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy > 0.95 and brier_score < 0.04


def test_distributed_fit_matches_ridge_solution_and_scores_edge_cases(
    spark, small_tasks
):
    # Corrupt every third text to create negative examples.
    rows = [
        (i, generate_text(i, 80).replace(" ", " " if i % 3 else "$$ "))
        for i in range(100, 190)
    ]
    labels = [(i, int(i % 3 > 0)) for i, _ in rows]
    ignored_labels = [(None, 0), (0, None), (9999, 0), labels[0]]
    labels_df = spark.createDataFrame(
        labels + ignored_labels, "doc_id long, quality int"
    )
    docs_df = documents(spark, rows + build_edge_case_rows())
    model = quality.fit(docs_df, labels_df.withColumn("text", F.lit("clash")))

    features = model.features(
        quality.text_statistics(pa.array([text for _, text in rows]))
    )
    penalty = quality.Settings().ridge * np.eye(features.shape[1])
    expected_weights = np.linalg.solve(
        features.T @ features + penalty, features.T @ [label for _, label in labels]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)

    scores = collect_rows(docs_df.select("doc_id", model.score()))
    assert len(scores) == len(rows + build_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [round(dict(scores)[i]) for i, _ in labels] == [label for _, label in labels]


def test_model_fitted_without_labels_accepts_all_documents(spark):
    docs_df = documents(spark, [(1, None), (2, "some words")])
    model = quality.fit(docs_df, spark.createDataFrame([], "doc_id long, quality int"))
    assert_rows(docs_df.select(model.score()), [(1.0,), (1.0,)])


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    settings = quality.Settings(features=20_000, bandwidth=2)
    features = quality.FourierMap.draw(np.ones(3), np.ones(3), settings)(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    bins = np.array([[2, 0.0, 0], [1, 0.3, 1], [3, 1.5, 1], [2, 2.0, 2]])
    knots, probabilities = quality.fit_isotonic_curve(bins)
    assert knots == pytest.approx([0, 0.45, 1]) and probabilities == pytest.approx(
        [0, 0.5, 1]
    )


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in build_edge_case_rows()]
    unbatched_stats = np.concatenate(
        [quality.text_statistics(pa.array([text])) for text in texts]
    )
    assert np.array_equal(quality.text_statistics(pa.array(texts)), unbatched_stats)
    assert not unbatched_stats[0].any()
    sqrt_stats = dict(
        zip(quality.STATISTICS, *quality.text_statistics(pa.array(["Ab Ab Ab #"])))
    )
    ratios = [sqrt_stats[name] ** 2 for name in ("capitals", "symbols", "top_word")]
    assert ratios == pytest.approx([0.3, 0.1, 0.5])
