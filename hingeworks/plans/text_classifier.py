"""A linear classifier for any DataFrame of texts and binary (0/1) labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hingeworks.functions import sampling
from hingeworks.functions.vectors import nested_literal, sparse_dot
from hingeworks.learning.blocks import SparseCodec
from hingeworks.learning.holdout import HoldoutResult, tune_and_test
from hingeworks.learning.model import LinearModel
from hingeworks.learning.samples import ClusterSamples
from hingeworks.learning.tuning import SearchConfig, TuningResult, cross_validate
from hingeworks.operators.rows import create_report_df
from hingeworks.operators.terms import TermHasher
from hingeworks.storage.tables import VersionedTable

# Regularization strengths, fold count and iteration limit for the text classifier.
TEXT_SEARCH = SearchConfig(
    strengths=(0.01, 0.1, 0.2, 0.5, 1.0), folds=3, max_iterations=10
)

_MODEL_SCHEMA = """
    intercept double, weights array<double>, bucket_count int, hash_variant string, strength double
"""


def predict_label(margin: Column) -> Column:
    """Return 1 for a positive margin, otherwise 0."""
    return (margin > 0).cast("int")


@dataclass(frozen=True)
class TextModel:
    """A linear model and the term hasher it was trained with."""

    linear: LinearModel
    hasher: TermHasher
    strength: float | None = None

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with ``margin`` and ``prediction``. Supports streaming input."""
        weights = nested_literal(self.linear.weights[0].tolist(), "array<double>")
        margin = sparse_dot(col("features"), weights) + float(self.linear.intercepts[0])
        scored_df = (
            self.hasher.vectors(df, text_col)
            .withColumn("margin", margin)
            .drop("features")
        )
        return scored_df.withColumn("prediction", predict_label(col("margin")))

    def save(
        self, table: VersionedTable, version: int | None = None, **properties
    ) -> int:
        weights = self.linear.weights[0].tolist()
        intercept = self.linear.intercepts[0]
        row = (
            intercept,
            weights,
            self.hasher.buckets,
            self.hasher.variant,
            self.strength,
        )
        return table.write(
            create_report_df(table.spark, [row], _MODEL_SCHEMA), version, **properties
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "TextModel":
        row = (
            VersionedTable(spark, path)
            .read(None if version is None else [version])
            .first()
        )
        hasher = TermHasher(row.bucket_count, row.hash_variant)
        return cls(LinearModel.of(row.weights, row.intercept), hasher, row.strength)


@dataclass(frozen=True)
class LabelledTexts:
    """A DataFrame and the names of its unique key, text and binary (0/1) label columns."""

    rows: DataFrame
    key: str
    text: str
    label: str = "label"

    def narrow(self) -> DataFrame:
        """Select the key, text and ``label`` columns of rows whose label is 0 or 1."""
        valid_df = self.rows.filter(col(self.label).isin(0, 1))
        return valid_df.select(
            self.key, self.text, col(self.label).cast("int").alias("label")
        )

    def samples(self, hasher: TermHasher, part: Column | None = None) -> ClusterSamples:
        vectors = hasher.vectors(self.narrow(), self.text)
        return ClusterSamples(vectors, hasher.buckets, SparseCodec(), part)


@dataclass(frozen=True)
class TextClassification:
    """A tuned model, its holdout results, and lazily evaluated predictions for every sample."""

    model: TextModel
    holdout: HoldoutResult
    predictions: DataFrame


def tune_and_refit(
    texts: LabelledTexts,
    hasher: TermHasher = TermHasher(),
    search: SearchConfig = TEXT_SEARCH,
    seed: int = sampling.DEFAULT_SEED,
) -> tuple[TextModel, TuningResult]:
    """Cross-validate on all ``texts`` and refit the best candidate on the full dataset."""
    with texts.samples(
        hasher, sampling.fold([texts.key], seed, search.folds)
    ) as samples:
        tuning = cross_validate(samples, search)
    return TextModel(tuning.model, hasher, tuning.strength), tuning


def classify_texts(
    texts: LabelledTexts,
    hasher: TermHasher = TermHasher(),
    search: SearchConfig = TEXT_SEARCH,
    seed: int = sampling.DEFAULT_SEED,
) -> TextClassification:
    """Split 70/30, tune and refit on the training set, and evaluate on the test set."""
    with texts.samples(
        hasher, sampling.assign_fold_or_test([texts.key], seed, search.folds)
    ) as samples:
        holdout = tune_and_test(samples, search)
    model = TextModel(holdout.tuning.model, hasher, holdout.tuning.strength)
    split_df = texts.narrow().withColumn(
        "split", sampling.assign_split([texts.key], seed)
    )
    return TextClassification(model, holdout, model.score(split_df, texts.text))
