"""Out-of-fold classification: each row is scored by a model that was not trained on its label."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.concurrency import run_concurrently
from meterloom.functions.cells import is_finite
from meterloom.workspace import materialize

_FEATURE_DECIMALS = 6


def _round_feature(feature: Column) -> Column:
    """Round a feature so summation order does not affect the trees; non-finite values become 0."""
    return F.when(is_finite(feature), F.round(feature, _FEATURE_DECIMALS)).otherwise(
        0.0
    )


def cross_fit(
    examples: DataFrame,
    key: Sequence[str],
    classes: int,
    min_classes: int = 1,
    num_folds: int = 4,
    num_trees: int = 30,
    depth: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Add out-of-fold class ``probabilities`` to rows with a ``features`` array and a ``label``.

    ``label`` is zero-based and nullable. Rows are assigned to folds by a hash of ``key``, and each
    fold is scored by a random forest trained on the labelled rows of the other folds. If those have
    fewer than ``min_classes`` classes, training is skipped and the probabilities are uniform.
    """
    label, fold = F.col("label"), F.col("fold")
    rounded = examples.withColumn("features", F.transform("features", _round_feature))
    with_folds = materialize(
        rounded.withColumn("fold", F.pmod(F.xxhash64(*key), num_folds))
    )
    fold_labels = (
        with_folds.filter(label.isNotNull()).select(fold, label).distinct().collect()
    )
    # Set the class count explicitly, because a training set may not contain every class.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    target = label.cast("double").alias("target", metadata=label_metadata)
    prepared = with_folds.select(
        "*", array_to_vector("features").alias("vector"), target
    )

    def score_fold(holdout_fold: int) -> DataFrame:
        holdout_rows = prepared.filter(fold == holdout_fold)
        probabilities = F.lit([1 / classes] * classes)
        if (
            len({row.label for row in fold_labels if row.fold != holdout_fold})
            >= min_classes
        ):
            # Disable bootstrapping so the trees do not depend on row order or partitioning.
            forest = RandomForestClassifier(
                featuresCol="vector",
                labelCol="target",
                numTrees=num_trees,
                maxDepth=depth,
                bootstrap=False,
                seed=seed,
            )
            model = forest.fit(
                prepared.filter((fold != holdout_fold) & label.isNotNull())
            )
            holdout_rows = model.transform(holdout_rows)
            probabilities = vector_to_array("probability")
        return holdout_rows.select(
            *examples.columns, probabilities.alias("probabilities")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(examples.sparkSession, score_fold, range(num_folds)),
    )
