"""Train, evaluate, publish and apply length-of-stay classifiers."""

from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hingeworks.plans import admissions, stay_experiments, stay_length
from hingeworks.queries import sql_parts
from hingeworks.queries.sql_parts import (
    BIN_EDGES,
    FLAGS,
    CODE_LIST_COLUMNS,
    MEASURE_BLOCKS,
)
from hingeworks.sources.tables import read_table
from hingeworks.storage.scratch import new_scratch_path

BACKTEST_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)


def classify_stay_length(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the length-of-stay pipeline end to end.

    Return the test-set confusion matrix with split sizes, regularisation strength and test error.
    """
    lines = read_table(spark, folder, "stay_file_lines")
    output = output or new_scratch_path(spark, "classify-stays")
    return stay_length.classify_stay_length(lines, output).report(spark)


def predict_held_out_stays(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return every sample's split, with margins and predicted classes for test rows only."""
    lines = read_table(spark, folder, "stay_file_lines")
    result = stay_length.classify_stay_length(
        lines, output or new_scratch_path(spark, "classify-stays")
    )
    test_only_columns = [
        when(col("split") == "test", col(name)).alias(name)
        for name in ("margins", "predicted_class")
    ]
    return result.predictions.select(
        *("file_name", "line_no", "stay_id", "true_class", "split"),
        *test_only_columns,
        lit(result.holdout.tuning.strength).alias("best_strength"),
        lit(result.holdout.test_error).cast("double").alias("test_error"),
    )


def train_stay_one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Train one unregularised SVM per class; return the weights and correct prediction counts."""
    return stay_experiments.fit_one_vs_rest_weights(
        *_read_stays_and_vectors(spark, folder)
    )


def stay_cross_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute five-fold accuracy per regularisation strength, resuming any run in ``output``."""
    output = output or new_scratch_path(spark, "stay-tuning")
    _, tuning = stay_experiments.tune_reg_param(
        *_read_stays_and_vectors(spark, folder), output
    )
    return tuning.table(spark)


def compare_stay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the contributions of code embeddings, one-hot features and the compact layout."""
    return stay_experiments.compare_features(*_read_stays_and_vectors(spark, folder))


def stay_backtest(
    spark: SparkSession, folder: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Fit only on stays before ``cutoff``; return true and predicted classes for later stays."""
    return stay_length.backtest(read_table(spark, folder, "stays"), cutoff)


def publish_stay_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save the full model, then score the admissions using only the saved model."""
    output = output or new_scratch_path(spark, "stay-model")
    model_path = stay_length.publish_model(read_table(spark, folder, "stays"), output)
    events = read_table(spark, folder, "admissions")
    return admissions.score_with_published_model(events, model_path, output)


def score_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each admission event's four margins and class with the latest pretrained model."""
    model = _load_pretrained_model(spark, folder)
    return admissions.score_events(read_table(spark, folder, "admissions"), model).drop(
        "accepted"
    )


ADMISSION_SCORES_SQL = f"""
WITH {sql_parts.SCORED_EVENTS}
SELECT event_id, stay_id, margins, predicted_class FROM scored_events
"""


def explain_stay_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each admission's predicted-class margin by flag, measure and code list."""
    model = _load_pretrained_model(spark, folder)
    return admissions.explain_events(read_table(spark, folder, "admissions"), model)


_BLOCK_WIDTHS = [
    *[100] * len(FLAGS),
    *(len(BIN_EDGES[name]) for name in MEASURE_BLOCKS),
    *[100] * len(CODE_LIST_COLUMNS),
]

BLOCK_CONTRIBUTIONS_SQL = f"""
WITH {sql_parts.SCORED_EVENTS},
spans AS (
    SELECT unnest({[*FLAGS, *MEASURE_BLOCKS, *CODE_LIST_COLUMNS]}) AS block,
           unnest({list(accumulate(_BLOCK_WIDTHS[:-1], initial=1))}) AS low,
           unnest({list(accumulate(_BLOCK_WIDTHS))}) AS high
),
blocks AS (
    SELECT event_id, block, predicted_class, own[low:high] AS block_weights,
           list_dot_product(own[low:high], features[low:high]) AS contribution
    FROM (SELECT event_id, predicted_class, features, weights[predicted_class + 1] AS own
          FROM scored_events JOIN event_features USING (event_id)
          WHERE predicted_class IS NOT NULL), spans
),
parts AS (
    SELECT event_id, block, code AS top_code,
           sum(list_dot_product(embedding::DOUBLE[], block_weights) / n) AS top_contribution
    FROM (SELECT event_id, list_name, list_name AS block, len(codes) AS n, unnest(codes) AS code
          FROM code_lists)
    JOIN code_vectors USING (list_name, code) JOIN blocks USING (event_id, block) GROUP BY ALL
)
SELECT event_id, block, predicted_class, contribution, top_code, top_contribution
FROM blocks LEFT JOIN parts USING (event_id, block)
QUALIFY row_number() OVER (
    PARTITION BY event_id, block ORDER BY round(top_contribution, 9) DESC, top_code
) = 1
"""


def _load_pretrained_model(spark: SparkSession, folder: str) -> stay_length.StayModel:
    models, vectors = (
        read_table(spark, folder, name) for name in ("stay_models", "code_vectors")
    )
    return stay_length.StayModel.newest_of(models, vectors)


def _read_stays_and_vectors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "stays"), read_table(spark, folder, "code_vectors")
