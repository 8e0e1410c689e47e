"""Train, tune and publish text classifiers."""

from pyspark.sql import DataFrame, SparkSession

from hingeworks.plans import spam, spam_experiments
from hingeworks.plans.text_classifier import (
    LabelledTexts,
    classify_texts,
    tune_and_refit,
)
from hingeworks.queries.inputs import read_mail_tables, read_labelled_mail
from hingeworks.sources.tables import read_table
from hingeworks.storage.scratch import new_scratch_path


def classify_mail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the mail pipeline; return one row of split sizes, best regularisation and test error."""
    output = output or new_scratch_path(spark, "classify-mail")
    return spam.classify_mail(*read_mail_tables(spark, folder), output).holdout.summary(
        spark
    )


def predict_held_out_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Return test-set labels with the tuned model's margins and predictions for error analysis."""
    predictions = classify_texts(read_labelled_mail(spark, folder)).predictions
    return predictions.filter("split = 'test'").drop("split")


def classify_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the labelled documents and return each one's split, margin and prediction."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    labelled_docs = LabelledTexts(
        documents.join(labels, "doc_id"), "doc_id", "text", "quality"
    )
    return classify_texts(labelled_docs).predictions


def train_spam_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Train an untuned SVM on all labelled mail and return its weights by hash bucket."""
    return spam_experiments.bucket_weights(read_labelled_mail(spark, folder))


def spam_svm_to_convergence(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the spam SVM until its objective is provably within 0.01 of the minimum."""
    output = output or new_scratch_path(spark, "spam-convergence")
    return spam_experiments.fit_to_convergence(
        read_labelled_mail(spark, folder), output
    )


def spam_grid_search(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute errors and ROC AUC per regularisation strength, resuming any run in ``output``."""
    output = output or new_scratch_path(spark, "spam-grid")
    return spam_experiments.grid_search(read_labelled_mail(spark, folder), output)


def spam_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each regularisation strength's ROC AUC on each of three folds, marking the best."""
    _, tuning = tune_and_refit(read_labelled_mail(spark, folder))
    return tuning.table(spark)


def compare_text_features(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether more hash buckets or IDF weighting improve the spam classifier."""
    return spam_experiments.compare_features(read_labelled_mail(spark, folder))


def train_spam_per_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    """Train a separate spam model for each mailbox, using only that mailbox's mail."""
    return spam_experiments.fit_per_mailbox(read_labelled_mail(spark, folder))


def publish_spam_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Tune and save a model, then score incoming mail using only the saved model."""
    output = output or new_scratch_path(spark, "spam-model")
    model_path = spam.publish_model(*read_mail_tables(spark, folder), output)
    arrivals = read_table(spark, folder, "mail_arrivals")
    return spam.score_with_published_model(arrivals, model_path, output)
