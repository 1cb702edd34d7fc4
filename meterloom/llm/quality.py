"""A quality classifier over document statistics: kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is
linear and its normal equations can be summed across partitions. The sums are accumulated per fold,
which gives every labelled row an out-of-fold score. Isotonic regression of the labels on those
scores converts scores to probabilities. All labelled rows are used, and the amount of data
collected to the driver depends only on the settings.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import (
    sizes_to_offsets,
    raw_bytes,
    run_offsets,
    iter_text_blocks,
    sanitize_text,
)
from meterloom.llm.sharing import prefilter
from meterloom.llm.words import combine_hashes, hash_words
from meterloom.workspace import materialize, scratch_folder

# Byte categories whose fractions of a text are used as statistics; all other bytes count as symbols.
_BYTE_KINDS = {
    "letters": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
}
STATISTICS = (
    *_BYTE_KINDS,
    "symbols",
    "short_words",
    "long_words",
    "repeated_words",
    "top_word",
    "repeated_triples",
    "top_triple",
    "log_words",
    "log_word_size",
)


@dataclass(frozen=True)
class Settings:
    """Training settings. ``bandwidth`` is the kernel width in standard deviations of the statistics."""

    features: int = 256
    bandwidth: float = 6.0
    ridge: float = 0.1
    folds: int = 3
    calibration_bins: int = 200
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to random Fourier features that approximate the kernel, plus a bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @staticmethod
    def draw(mean: np.ndarray, std: np.ndarray, settings: Settings) -> "FourierMap":
        rng = np.random.default_rng(settings.seed)
        length_scales = settings.bandwidth * np.maximum(std, 0.01)
        frequencies = (
            rng.standard_normal((len(mean), settings.features)) / length_scales[:, None]
        )
        phases = rng.uniform(0, 2 * np.pi, settings.features) - mean @ frequencies
        return FourierMap(frequencies, phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack((features, np.ones(len(features))))


@dataclass(frozen=True)
class Model:
    """Ridge weights and a monotonic calibration curve from scores (``knots``) to ``probabilities``."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, based only on its full content.

        A null text is treated as empty, and identical texts get the same score.
        """

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features(text_statistics(texts)) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return quality(sanitize_text(text))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text; all values are 0 for an empty text."""
    blocks = iter_text_blocks([pa.record_batch({"text": texts})])
    empty = np.empty((0, len(STATISTICS)))
    return np.concatenate(
        [empty, *(_compute_block_statistics(block["text"]) for block in blocks)]
    )


def _compute_block_statistics(texts: pa.Array) -> np.ndarray:
    offsets, data = raw_bytes(texts)
    histograms = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    byte_counts = [
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in _BYTE_KINDS.values()
    ]
    byte_ratios = np.array(
        [*byte_counts, np.diff(offsets) - sum(byte_counts)]
    ) / np.diff(offsets).clip(1)

    word_offsets, words, sizes = hash_words(texts)
    n_words = np.diff(word_offsets)
    row_ids = np.repeat(np.arange(len(texts)), n_words)
    n_short, n_long, total_size = (
        np.diff(sizes_to_offsets(v)[word_offsets])
        for v in (sizes <= 3, sizes > 20, sizes)
    )
    same_text = row_ids[2:] == row_ids[:-2]
    trigrams = combine_hashes(combine_hashes(words[:-2], words[1:-1]), words[2:])[
        same_text
    ]
    repeats = _count_repeats(row_ids, words, len(texts)) + _count_repeats(
        row_ids[2:][same_text], trigrams, len(texts)
    )
    word_ratios = np.array([n_short, n_long, *repeats]) / n_words.clip(1)
    # The square root spreads out small ratios, where texts differ most.
    sqrt_ratios = np.sqrt([*byte_ratios, *word_ratios])
    return np.column_stack(
        (*sqrt_ratios, np.log1p(n_words), np.log1p(total_size / n_words.clip(1)))
    )


def _count_repeats(
    row_ids: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's repeat occurrences, both in total and for its most frequent hash."""
    keys = np.sort(row_ids << 40 | (hashes >> 24).view(np.int64))
    runs = run_offsets(keys)
    run_row_ids = keys[runs[:-1]] >> 40
    repeats = np.diff(runs) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_row_ids, repeats)
    return np.bincount(run_row_ids, repeats, n_texts), max_repeats


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``docs.text``, joined on ``doc_id``.

    Rows with a null id or label are excluded. Multiple labels for an id are averaged, and duplicate
    documents each count as an example. If no documents are labelled, every text scores 1. Other
    columns in either table are ignored.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                batch["doc_id"],
                batch["fold"],
                *text_statistics(batch["text"]).T,
            ]
            yield pa.record_batch(columns, ["doc_id", "fold", *STATISTICS])

    with scratch_folder(docs.sparkSession) as scratch:
        doc_labels = labels.select(
            F.col("doc_id").cast("long"), F.col("quality").cast("double")
        )
        doc_labels = (
            doc_labels.dropna().groupBy("doc_id").agg(F.avg("quality").alias("label"))
        )
        doc_labels = materialize(doc_labels, scratch)
        # Assign duplicate texts to the same fold to prevent label leakage during calibration.
        fold = F.pmod(F.xxhash64(sanitize_text()), settings.folds).alias("fold")
        texts = docs.select(
            F.col("doc_id").cast("long"), fold, sanitize_text().alias("text")
        )
        schema = ", ".join(
            ["doc_id long, fold long", *[f"{name} double" for name in STATISTICS]]
        )
        doc_stats = prefilter(texts, doc_labels, ["doc_id"]).mapInArrow(
            compute_statistics, schema
        )
        return _fit_examples(
            materialize(doc_stats.join(doc_labels, "doc_id"), scratch), settings
        )


def _fit_examples(examples: DataFrame, settings: Settings) -> Model:
    moments = [F.array(*map(moment, STATISTICS)) for moment in (F.avg, F.stddev_pop)]
    count, *mean_and_std = examples.agg(F.count("*"), *moments).first()
    feature_map = FourierMap.draw(
        *np.nan_to_num(np.array(mean_and_std, float)), settings
    )
    if not count:
        return Model(
            feature_map, np.zeros(settings.features + 1), np.zeros(1), np.ones(1)
        )
    fold_grams = _compute_gram_matrices(examples, feature_map, settings)
    total_gram = fold_grams.sum(axis=0)
    oof_weights = np.array(
        [_solve_ridge(total_gram - gram, settings.ridge) for gram in fold_grams]
    )
    bins = _bin_out_of_fold_scores(
        examples, feature_map, oof_weights, settings.calibration_bins
    )
    return Model(
        feature_map, _solve_ridge(total_gram, settings.ridge), *fit_isotonic_curve(bins)
    )


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTICS])


def _compute_gram_matrices(
    examples: DataFrame, feature_map: FourierMap, settings: Settings
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label appended as the last column."""
    shape = settings.folds, settings.features + 2, settings.features + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                (feature_map(_to_statistics_matrix(batch)), batch["label"].to_numpy())
            )
            for fold, gram in enumerate(grams):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows
        flat_indices = np.flatnonzero(np.triu(grams))
        yield pa.record_batch({"cell": flat_indices, "value": grams.flat[flat_indices]})

    partial_sums = examples.mapInArrow(aggregate_partition, "cell long, value double")
    flat_indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    upper = np.zeros(shape)
    upper.flat[flat_indices.to_numpy()] = values.to_numpy()
    return upper + np.triu(upper, 1).transpose(0, 2, 1)


def _solve_ridge(gram: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + l2_penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _bin_out_of_fold_scores(
    examples: DataFrame,
    feature_map: FourierMap,
    oof_weights: np.ndarray,
    bins_per_unit: int,
) -> np.ndarray:
    """Return the row count, score sum and label sum per out-of-fold score bin, in ascending order."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = (
                feature_map(_to_statistics_matrix(batch))
                * oof_weights[batch["fold"].to_numpy()]
            )
            yield pa.record_batch(
                {"score": terms.sum(axis=1).clip(-1, 2), "label": batch["label"]}
            )

    scores = examples.mapInArrow(score_batches, "score double, label double")
    binned = scores.groupBy(F.floor(F.col("score") * bins_per_unit))
    sums = binned.agg(F.count("*"), F.sum("score"), F.sum("label")).collect()
    return np.array(sorted(sums))[:, 1:]


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts
