"""Compute ROC metrics from the validation scores logged by past cross-validation runs."""

from pyspark.sql import DataFrame, SparkSession

from hingeworks.operators import metrics, roc
from hingeworks.queries import sql_parts
from hingeworks.sources.tables import read_table

_CANDIDATE_KEY = ["run_id", "candidate"]


def roc_area_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged candidate and fold."""
    return roc.roc_area(
        read_table(spark, folder, "tuning_scores"), [*_CANDIDATE_KEY, "fold"]
    )


FOLD_ROC_AUC_SQL = sql_parts.roc_auc_by_group(
    "tuning_scores", "run_id, candidate, fold"
)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged candidate's full ROC curve over pooled folds, for threshold selection."""
    return roc.roc_curve(read_table(spark, folder, "tuning_scores"), _CANDIDATE_KEY)


ROC_CURVE_SQL = """
SELECT DISTINCT run_id, candidate, margin + 0.0 AS threshold,
       (sum(label) OVER at_or_above)::BIGINT AS true_pos,
       (sum(1 - label) OVER at_or_above)::BIGINT AS false_pos,
       true_pos / nullif(sum(label) OVER everything, 0) AS true_pos_rate,
       false_pos / nullif(sum(1 - label) OVER everything, 0) AS false_pos_rate
FROM tuning_scores WHERE label IN (0, 1) AND NOT isnan(margin)
WINDOW everything AS (PARTITION BY run_id, candidate),
       at_or_above AS (PARTITION BY run_id, candidate ORDER BY margin DESC)
"""


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each logged candidate's ROC AUC to within 0.005, without ranking the scores."""
    return roc.approx_roc_area(
        read_table(spark, folder, "tuning_scores"), _CANDIDATE_KEY
    )


def select_best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate's mean ROC AUC and mark the best candidate in each logged run."""
    return metrics.choose_candidates(
        roc_area_by_fold(spark, folder), ["run_id"], "roc_area"
    )


BEST_CANDIDATES_SQL = f"""
SELECT *, mean_roc_area IS NOT NULL AND row_number() OVER (
              PARTITION BY run_id ORDER BY round(mean_roc_area, 9) DESC NULLS LAST, candidate
          ) = 1 AS chosen
FROM (SELECT run_id, candidate, count(roc_area)::INT AS folds_used, avg(roc_area) AS mean_roc_area
      FROM ({FOLD_ROC_AUC_SQL}) GROUP BY ALL)
"""
