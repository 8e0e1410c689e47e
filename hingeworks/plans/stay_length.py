"""Length-of-stay pipelines: build feature tables, evaluate classifiers and publish models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    desc,
    lit,
    sequence,
    transform,
    when,
)

from hingeworks.concurrency import run_concurrently
from hingeworks.functions import sampling
from hingeworks.learning.holdout import HoldoutResult, tune_and_test
from hingeworks.learning.model import LinearModel
from hingeworks.learning.records import samples_from_encoded, samples_from_records
from hingeworks.learning.skipgram import SkipGramConfig, learn_code_vectors
from hingeworks.learning.svm import fit_svm
from hingeworks.learning.tuning import SearchConfig, cross_validate
from hingeworks.operators.embeddings import CodeVectors
from hingeworks.operators.encoding import (
    EncodingConfig,
    OneHotLayout,
    RecordEncoder,
    RecordScorer,
)
from hingeworks.plans.stay_files import (
    STAY_FILE_FORMAT,
    parse_stay_records,
    read_stay_files,
)
from hingeworks.plans.stay_records import STAY_CLASSES, STAY_ENCODING, filter_trainable
from hingeworks.plans.vector_classifier import VectorModel
from hingeworks.sources.delimited import DelimitedFormat
from hingeworks.storage.tables import VersionedTable, store

# Regularization strengths, fold count and iteration limit for the length-of-stay classifier.
STAY_SEARCH = SearchConfig(
    strengths=(1.0, 0.1, 0.01), folds=5, max_iterations=5, one_vs_rest=True
)
DEFAULT_REG_PARAM = 0.1

_LINE_KEY = ["file_name", "line_no"]
# Mean embeddings take 4 kB per row. Snappy only compresses repeats within 16 rows; Zstandard's
# window covers about 500 rows, provided they are in the same Parquet page.
_FEATURE_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.size": 4 * 2**20}


class StayModel(RecordScorer):
    """The bin edges, flag widths, code embeddings and weights needed to predict length of stay."""

    def predict_foreseen(self, records: DataFrame, key: Sequence[str]) -> DataFrame:
        """Like ``predict``, but unsupported flag values yield false ``accepted`` and null results."""
        accepted = self.encoder.layout.unforeseen_flag().isNull()
        predictions = self.predict(records.withColumn("accepted", accepted), key)
        result_cols = "margins", "predicted_class"
        return predictions.withColumns(
            {c: when(col("accepted"), col(c)) for c in result_cols}
        )

    def save(self, table: VersionedTable) -> int:
        return save_encoder(self.encoder, table, linear=self.linear.to_lists())

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "StayModel":
        table = VersionedTable(spark, path)
        linear = LinearModel.of(**table.properties(version)["linear"])
        return cls(load_encoder(table, version), linear)

    @classmethod
    def newest_of(cls, models: DataFrame, code_vectors: DataFrame) -> "StayModel":
        """Load the latest pretrained model. Each flag's width equals the missing-value sentinel."""
        row = models.orderBy(desc("model_id")).first()
        if row is None:
            raise ValueError("the table of length-of-stay models is empty")
        widths = (STAY_ENCODING.missing_flag,) * len(STAY_ENCODING.flags)
        encoder = RecordEncoder(
            OneHotLayout(STAY_ENCODING, widths), CodeVectors(code_vectors)
        )
        return cls(encoder, LinearModel.of(row.weights, row.intercepts, STAY_CLASSES))


@dataclass(frozen=True)
class StayClassification:
    """A tuned model, its holdout results, and lazily evaluated predictions for every sample."""

    model: StayModel
    holdout: HoldoutResult
    predictions: DataFrame

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the confusion matrix, with train/test sizes and the test error in every row."""
        return self.holdout.matrix(spark, STAY_CLASSES, "stays")


def fit_encoder(
    stays: DataFrame,
    encoding: EncodingConfig = STAY_ENCODING,
    embedding: SkipGramConfig = SkipGramConfig(),
) -> RecordEncoder:
    """Fit the one-hot flag widths and train embeddings for every code list."""
    layout, vectors = run_concurrently(
        stays.sparkSession,
        [
            lambda: OneHotLayout.fit(stays, encoding),
            lambda: learn_code_vectors(stays, encoding.lists, embedding),
        ],
    )
    return RecordEncoder(layout, CodeVectors(vectors, embedding.dimensions))


def fit_encoder_with_vectors(
    stays: DataFrame, code_vectors: DataFrame, encoding: EncodingConfig = STAY_ENCODING
) -> RecordEncoder:
    """Fit only the one-hot flag widths, using pretrained code embeddings."""
    return RecordEncoder(OneHotLayout.fit(stays, encoding), CodeVectors(code_vectors))


def save_encoder(encoder: RecordEncoder, table: VersionedTable, **properties) -> int:
    """Write a table version with the code embeddings as rows and everything else as properties."""
    layout = encoder.layout.to_dict()
    vectors = encoder.vectors
    return table.write(
        vectors.table, layout=layout, dimensions=vectors.dimensions, **properties
    )


def load_encoder(table: VersionedTable, version: int | None = None) -> RecordEncoder:
    version = table.latest() if version is None else version
    properties = table.properties(version)
    vectors = CodeVectors(table.read([version]), properties["dimensions"])
    return RecordEncoder(OneHotLayout.from_dict(properties["layout"]), vectors)


def classify_records(
    records: DataFrame,
    output: str,
    encoding: EncodingConfig = STAY_ENCODING,
    search: SearchConfig = STAY_SEARCH,
    seed: int = sampling.DEFAULT_SEED,
    embedding: SkipGramConfig = SkipGramConfig(),
) -> StayClassification:
    """Run the full pipeline on parsed patient records: encode, split, tune, refit and evaluate.

    The encoders are fitted on all records, including test features but not test labels;
    ``backtest`` holds out both. Rejected records, candidate scores (``tuning``) and the test set's
    ``confusion`` matrix are written under ``output``.
    """
    spark = records.sparkSession
    stays = filter_trainable(records, output, encoding)
    encoder = fit_encoder(stays, encoding, embedding)
    fold_or_test = sampling.assign_fold_or_test(_LINE_KEY, seed, search.folds)
    with samples_from_records(stays, _LINE_KEY, encoder, fold_or_test) as samples:
        holdout = tune_and_test(samples, replace(search, classes=STAY_CLASSES))
    model = StayModel(encoder, holdout.tuning.model)
    predictions, *_ = run_concurrently(
        spark,
        [
            lambda: model.predict(stays, _LINE_KEY),
            lambda: holdout.tuning.save(spark, f"{output}/tuning"),
            lambda: store(
                holdout.matrix(spark, STAY_CLASSES, "stays"), f"{output}/confusion"
            ),
        ],
    )
    return StayClassification(
        model, holdout, _select_predictions_with_split(predictions, seed)
    )


def classify_stay_length(
    lines: DataFrame, output: str, layout: DelimitedFormat = STAY_FILE_FORMAT, **options
) -> StayClassification:
    """Parse a DataFrame of raw file lines and run ``classify_records``."""
    return classify_records(
        parse_stay_records(lines, output, layout), output, **options
    )


def classify_stay_files(
    spark: SparkSession,
    path: str,
    output: str,
    layout: DelimitedFormat = STAY_FILE_FORMAT,
    **options,
) -> StayClassification:
    """Read a file or directory of files and run ``classify_records``."""
    return classify_records(
        read_stay_files(spark, path, output, layout), output, **options
    )


def build_feature_table(
    lines: DataFrame,
    output: str,
    layout: DelimitedFormat = STAY_FILE_FORMAT,
    embedding: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Write the encoder and each trainable record's class and features under ``output``.

    One-hot features are stored as their nonzero indices. The feature table records its encoder
    version, so the two stay consistent if a run fails between the writes.
    """
    stays = filter_trainable(parse_stay_records(lines, output, layout), output)
    encoder = fit_encoder(stays, embedding=embedding)
    version = save_encoder(
        encoder, VersionedTable(lines.sparkSession, f"{output}/encoder")
    )
    features = encoder.with_embedded(stays, _LINE_KEY).select(
        *_LINE_KEY,
        "stay_id",
        col("label").alias("stay_class"),
        lit(encoder.size).alias("size"),
        encoder.layout.ones().alias("ones"),
        "embedded",
    )
    path = f"{output}/features"
    return store(
        features, path, parquet_options=_FEATURE_WRITE_OPTIONS, encoder_version=version
    )


def classify_stored_features(
    spark: SparkSession,
    output: str,
    search: SearchConfig = STAY_SEARCH,
    seed: int = sampling.DEFAULT_SEED,
) -> StayClassification:
    """Tune, refit and evaluate on the features that ``build_feature_table`` wrote to ``output``."""
    table = VersionedTable(spark, f"{output}/features")
    version = table.properties()["encoder_version"]
    encoder = load_encoder(VersionedTable(spark, f"{output}/encoder"), version)
    encoded_df = table.read().withColumnRenamed("stay_class", "label")
    fold_or_test = sampling.assign_fold_or_test(_LINE_KEY, seed, search.folds)
    with samples_from_encoded(encoded_df, encoder, fold_or_test) as samples:
        holdout = tune_and_test(samples, replace(search, classes=STAY_CLASSES))
    indices = sequence(lit(0), lit(encoder.layout.size - 1))
    one_hot = transform(
        indices, lambda index: array_contains("ones", index).cast("double")
    )
    features_df = encoded_df.withColumn("features", concat(one_hot, "embedded"))
    scored_df = VectorModel(holdout.tuning.model).score(features_df)
    predictions = _select_predictions_with_split(
        scored_df.withColumnRenamed("prediction", "predicted_class"), seed
    )
    return StayClassification(
        StayModel(encoder, holdout.tuning.model), holdout, predictions
    )


def backtest(
    stays: DataFrame,
    cutoff: datetime,
    search: SearchConfig = STAY_SEARCH,
    seed: int = sampling.DEFAULT_SEED,
    embedding: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Fit the encoder and model on stays discharged before ``cutoff`` and predict later stays."""
    trainable_df = filter_trainable(stays)
    train_df = trainable_df.filter(col("discharged_at") < cutoff)
    test_df = trainable_df.filter(col("discharged_at") >= cutoff)
    encoder = fit_encoder(train_df, embedding=embedding)
    fold = sampling.fold(["stay_id"], seed, search.folds)
    with samples_from_records(train_df, ["stay_id"], encoder, fold) as samples:
        model = StayModel(encoder, cross_validate(samples, search).model)
    predictions = model.predict(test_df, ["stay_id"])
    return predictions.select(
        "stay_id", col("label").alias("true_class"), "predicted_class"
    )


def publish_model(
    stays: DataFrame,
    output: str,
    reg_param: float = DEFAULT_REG_PARAM,
    embedding: SkipGramConfig = SkipGramConfig(),
) -> str:
    """Fit on all trainable stays, save the model as a new version and return its path."""
    trainable_df = filter_trainable(stays, output)
    encoder = fit_encoder(trainable_df, embedding=embedding)
    with samples_from_records(trainable_df, ["stay_id"], encoder) as samples:
        fit_result = fit_svm(
            samples, replace(STAY_SEARCH.spec(reg_param), classes=STAY_CLASSES)
        )
    path = f"{output}/model"
    StayModel(encoder, fit_result.model).save(VersionedTable(stays.sparkSession, path))
    return path


def _select_predictions_with_split(predictions: DataFrame, seed: int) -> DataFrame:
    true_class = col("label").alias("true_class")
    split = sampling.assign_split(_LINE_KEY, seed)
    result_cols = true_class, split.alias("split"), "margins", "predicted_class"
    id_cols = [name for name in (*_LINE_KEY, "stay_id") if name in predictions.columns]
    return predictions.select(*id_cols, *result_cols)
