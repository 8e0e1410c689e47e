"""A binary or one-vs-rest linear classifier for any DataFrame of feature vectors and labels.

Features can be a numeric array or a dense or sparse Spark ML vector.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    when,
    zip_with,
)

from hingeworks.functions import sampling
from hingeworks.functions.vectors import as_sparse, nested_literal, argmax, sparse_dot
from hingeworks.learning.blocks import SparseCodec
from hingeworks.learning.holdout import HoldoutResult, tune_and_test
from hingeworks.learning.model import LinearModel
from hingeworks.learning.samples import ClusterSamples
from hingeworks.learning.tuning import SearchConfig
from hingeworks.storage.scratch import stage
from hingeworks.storage.tables import store


@dataclass(frozen=True)
class VectorModel:
    """A linear model that scores a column of vectors."""

    linear: LinearModel

    def score(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add ``margins`` and ``prediction`` (both null for invalid vectors) without a shuffle."""
        linear = self.linear
        weights = nested_literal(linear.weights.tolist(), "array<array<double>>")
        intercepts = nested_literal(linear.intercepts.tolist(), "array<double>")
        vector = col("_vector")
        margins = col("margins")
        class_margins = zip_with(
            weights,
            intercepts,
            lambda coefs, intercept: intercept + sparse_dot(vector, coefs),
        )
        if linear.classes is None:
            prediction = (margins[0] > 0).cast("int")
        else:
            prediction = get(
                nested_literal(linear.classes, "array<int>"), argmax(margins)
            )
        return (
            df.withColumn("_vector", as_sparse(df, features))
            .withColumn(
                "margins",
                when(_is_valid_vector(vector, linear.weights.shape[1]), class_margins),
            )
            .withColumn("prediction", prediction)
            .drop("_vector")
        )


@dataclass(frozen=True)
class VectorClassification:
    """A tuned model, its holdout results, and every sample with its ``split`` and scores."""

    model: VectorModel
    holdout: HoldoutResult
    predictions: DataFrame


def classify_vectors(
    df: DataFrame,
    search: SearchConfig,
    output: str,
    features: str = "features",
    label: str = "label",
    key: Sequence[str] = (),
    size: int | None = None,
    seed: int = sampling.DEFAULT_SEED,
) -> VectorClassification:
    """Split 70/30, tune and refit on the training set, and evaluate on the test set.

    A valid sample has ``size`` finite features (default: the most common vector size) and a label
    of 0 or 1, or any non-negative integer for one-vs-rest. Invalid rows are written to
    ``output/rejected_rows``. If no unique ``key`` is given, rows are staged with a surrogate key.
    """
    input_cols = df.columns
    if not key:
        key = ["_row"]
        df = stage(
            df.withColumn("_row", monotonically_increasing_id()), "numbered-rows"
        )
    df = df.withColumn("_vector", as_sparse(df, features))
    vector = col("_vector")
    size = size or _most_common_size(df, vector)
    target = col(label).try_cast("int")
    is_valid_label = (target == col(label)) & (
        target >= 0 if search.one_vs_rest else target.isin(0, 1)
    )
    reason = when(~_is_valid_vector(vector, size), "no usable vector").when(
        ~is_valid_label.eqNullSafe(True), "no usable label"
    )
    rejected_df = df.withColumn("reason", reason).filter("reason IS NOT NULL")
    store(rejected_df.drop("_vector", "_row"), f"{output}/rejected_rows")

    valid_df = df.filter(reason.isNull())
    fold_or_test = sampling.assign_fold_or_test(key, seed, search.folds).alias("part")
    samples_df = valid_df.select(
        fold_or_test, vector.alias("features"), target.alias("label")
    )
    with ClusterSamples(samples_df, size, SparseCodec(), col("part")) as samples:
        holdout = tune_and_test(samples, search)
    holdout.tuning.save(df.sparkSession, f"{output}/tuning")
    model = VectorModel(holdout.tuning.model)
    split_df = valid_df.withColumn("split", sampling.assign_split(key, seed))
    split_df = split_df.select(*dict.fromkeys([*input_cols, "split"]))
    return VectorClassification(model, holdout, model.score(split_df, features))


def _most_common_size(df: DataFrame, vector: Column) -> int:
    size_counts = df.groupBy(vector["size"].alias("size")).count().filter("size > 0")
    most_common = size_counts.orderBy(desc("count"), "size").first()
    return most_common.size if most_common else 1


def _is_valid_vector(vector: Column, size: int) -> Column:
    all_finite = forall(vector["values"], lambda value: F.abs(value) < float("inf"))
    return coalesce((vector["size"] == size) & all_finite, lit(False))
