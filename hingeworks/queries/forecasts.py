"""Evaluation metrics for the planners' length-of-stay forecasts."""

from pyspark.sql import DataFrame, SparkSession

from hingeworks.operators import metrics
from hingeworks.plans.forecasts import count_forecasts, join_with_stays
from hingeworks.queries import sql_parts
from hingeworks.sources.tables import read_table


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and error rate per forecaster and hospital."""
    scores = metrics.accuracy(_pairs(spark, folder), ["forecaster", "hospital_id"])
    return scores.withColumnRenamed("pairs", "forecasts")


FORECAST_ACCURACY_SQL = f"""
WITH {sql_parts.FORECAST_PAIRS}
SELECT forecaster, hospital_id, count(*) AS forecasts,
       count(*) FILTER (predicted_class = true_class) AS correct,
       correct / forecasts AS accuracy, 1 - correct / forecasts AS error
FROM pairs GROUP BY forecaster, hospital_id
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count forecasts by forecaster, true class and predicted class, including zero counts."""
    matrix = metrics.confusion_matrix(_pairs(spark, folder), ["forecaster"])
    return matrix.withColumnRenamed("pairs", "forecasts")


CONFUSION_MATRIX_SQL = f"""
WITH {sql_parts.FORECAST_PAIRS},
classes AS (SELECT DISTINCT forecaster, unnest([true_class, predicted_class]) AS class FROM pairs),
grid AS (
    SELECT forecaster, a.class AS true_class, b.class AS predicted_class
    FROM classes a JOIN classes b USING (forecaster)
),
cells AS (SELECT forecaster, true_class, predicted_class, count(*) AS n FROM pairs GROUP BY ALL)
SELECT grid.*, coalesce(n, 0) AS forecasts
FROM grid LEFT JOIN cells USING (forecaster, true_class, predicted_class)
"""


def class_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per forecaster and class.

    Overall accuracy can mask poor performance on long stays.
    """
    scores = metrics.class_scores(_pairs(spark, folder), ["forecaster"])
    return scores.withColumnRenamed("class", "stay_class")


CLASS_SCORES_SQL = f"""
WITH {sql_parts.FORECAST_PAIRS}
SELECT forecaster, stay_class,
       count(*) FILTER (true_class = stay_class) AS actual,
       count(*) FILTER (predicted_class = stay_class) AS predicted,
       count(*) FILTER (predicted_class = true_class) AS correct,
       if(predicted = 0, 0, correct / predicted) AS class_precision,
       if(actual = 0, 0, correct / actual) AS class_recall,
       2 * correct / (actual + predicted) AS f1
FROM (SELECT *, unnest(list_distinct([true_class, predicted_class])) AS stay_class FROM pairs)
GROUP BY forecaster, stay_class
"""


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    forecast_counts = count_forecasts(read_table(spark, folder, "stay_forecasts"))
    return join_with_stays(
        forecast_counts, read_table(spark, folder, "stays"), keep=["hospital_id"]
    )
