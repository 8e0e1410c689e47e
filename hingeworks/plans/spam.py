"""Spam pipelines that build feature tables and train, evaluate and publish classifiers.

``files_df`` has ``file_name`` and ``content``; ``lines_df`` is the label file as ``(line_no, line)``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, left, lit

from hingeworks.concurrency import run_concurrently
from hingeworks.functions import sampling
from hingeworks.learning.blocks import SparseCodec
from hingeworks.learning.holdout import HoldoutResult, tune_and_test
from hingeworks.learning.samples import ClusterSamples
from hingeworks.learning.tuning import SearchConfig
from hingeworks.operators.terms import TermHasher
from hingeworks.plans.mail_labels import filter_usable_mail
from hingeworks.plans.text_classifier import (
    TEXT_SEARCH,
    LabelledTexts,
    TextClassification,
    TextModel,
    classify_texts,
    tune_and_refit,
)
from hingeworks.sources.folders import read_folder
from hingeworks.sources.lines import read_lines
from hingeworks.storage.scratch import stage
from hingeworks.storage.tables import VersionedTable, store

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20


def prepare_labelled_mail(
    files_df: DataFrame, lines_df: DataFrame, output: str | None = None
) -> LabelledTexts:
    """Build the labelled dataset. Write rejected files and label lines to ``output``, if set."""
    return LabelledTexts(
        filter_usable_mail(files_df, lines_df, output), key="file_name", text="content"
    )


def classify_mail(
    files_df: DataFrame,
    lines_df: DataFrame,
    output: str,
    hasher: TermHasher = TermHasher(),
    seed: int = sampling.DEFAULT_SEED,
    search: SearchConfig = TEXT_SEARCH,
) -> TextClassification:
    """Run the end-to-end mail pipeline: label, split, tune, refit and test.

    Writes rejected records, every candidate's scores (``tuning``) and a ``preview`` of the train
    and test splits under ``output``. The preview is also logged.
    """
    mail = prepare_labelled_mail(files_df, lines_df, output)

    def write_and_log_preview() -> None:
        preview_df = store(preview_splits(mail, seed), f"{output}/preview")
        log.info(
            "first rows of each side:\n%s", preview_df.toPandas().to_string(index=False)
        )

    jobs = [lambda: classify_texts(mail, hasher, search, seed), write_and_log_preview]
    result = run_concurrently(files_df.sparkSession, jobs)[0]
    result.holdout.tuning.save(files_df.sparkSession, f"{output}/tuning")
    return result


def read_mail(
    spark: SparkSession, folder: str, label_file: str
) -> tuple[DataFrame, DataFrame]:
    """Read a mail folder and label file as ``(files_df, lines_df)``, opening each file once."""
    lines_df = read_lines(spark, label_file, "label file")
    return stage(read_folder(spark, folder, "mail folder"), "mail"), lines_df


def classify_mail_folder(
    spark: SparkSession, folder: str, label_file: str, output: str, **options
) -> TextClassification:
    """Read a mail folder and label file, then run ``classify_mail``."""
    return classify_mail(*read_mail(spark, folder, label_file), output, **options)


def preview_splits(mail: LabelledTexts, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Return the first usable files of the train and test splits, with strings truncated.

    Covers both splits in one pass: each task truncates the content and emits only its top rows.
    """
    snippet = left("content", lit(PREVIEW_WIDTH)).alias("content")
    split = sampling.assign_split(["file_name"], seed).alias("split")
    row_number = F.row_number().over(Window.partitionBy("split").orderBy("file_name"))
    return (
        mail.rows.select(split, "file_name", snippet, "label")
        .withColumn("place", row_number)
        .where(col("place") <= PREVIEW_ROWS)
        .coalesce(1)
        .sortWithinPartitions(desc("split"), "place")
        .withColumn("file_name", left("file_name", lit(PREVIEW_WIDTH)))
        .drop("place")
    )


def build_feature_table(
    files_df: DataFrame,
    lines_df: DataFrame,
    output: str,
    hasher: TermHasher = TermHasher(),
) -> DataFrame:
    """Write each usable file's label and term counts to ``output`` for reuse in training runs."""
    vectors_df = hasher.vectors(
        prepare_labelled_mail(files_df, lines_df, output).narrow(), "content"
    )
    features_df = vectors_df.select(
        "file_name",
        "label",
        col("features.indices").alias("buckets"),
        col("features.values").cast("array<int>").alias("counts"),
    )
    return store(
        features_df,
        f"{output}/features",
        buckets=hasher.buckets,
        variant=hasher.variant,
    )


def classify_stored_features(
    spark: SparkSession,
    output: str,
    search: SearchConfig = TEXT_SEARCH,
    seed: int = sampling.DEFAULT_SEED,
) -> tuple[TextModel, HoldoutResult]:
    """Tune and test a model on the features that ``build_feature_table`` wrote to ``output``."""
    table = VersionedTable(spark, f"{output}/features")
    hasher = TermHasher(**table.properties())
    features = expr("struct(buckets AS indices, counts AS values)")
    vectors_df = table.read().withColumn("features", features)
    split = sampling.assign_fold_or_test(["file_name"], seed, search.folds)
    with ClusterSamples(vectors_df, hasher.buckets, SparseCodec(), split) as samples:
        holdout = tune_and_test(samples, search)
    return TextModel(holdout.tuning.model, hasher, holdout.tuning.strength), holdout


def publish_model(
    files_df: DataFrame,
    lines_df: DataFrame,
    output: str,
    hasher: TermHasher = TermHasher(),
) -> str:
    """Tune on all usable mail, save the model as a new version and return its path."""
    model, _ = tune_and_refit(prepare_labelled_mail(files_df, lines_df, output), hasher)
    path = f"{output}/model"
    model.save(VersionedTable(files_df.sparkSession, path))
    return path


def score_with_published_model(
    messages_df: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score messages with the latest model at ``model_path`` and write deduplicated predictions."""
    model = TextModel.load(messages_df.sparkSession, model_path)
    # Duplicates get identical scores, so deduplicate after scoring to avoid shuffling the text.
    predictions_df = model.score(
        messages_df.select("message_id", "content"), "content"
    ).distinct()
    return store(predictions_df, f"{output}/predictions")
