"""Apply the classifiers to a table of precomputed feature vectors."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hingeworks.concurrency import run_concurrently
from hingeworks.learning.tuning import SearchConfig
from hingeworks.plans.stay_length import STAY_SEARCH
from hingeworks.plans.text_classifier import TEXT_SEARCH
from hingeworks.plans.vector_classifier import classify_vectors
from hingeworks.sources.tables import read_table
from hingeworks.storage.scratch import new_scratch_path

EMBEDDING_SIZE = 64


def classify_vector_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train binary (label parity) and multiclass models and score each embedding with both."""
    embeddings = read_table(spark, folder, "embeddings")
    label = col("label")
    output = output or new_scratch_path(spark, "classify-vectors")

    def train_and_predict(
        task: str, target: Column, search_config: SearchConfig
    ) -> DataFrame:
        result = classify_vectors(
            embeddings.withColumn("target", target),
            search_config,
            f"{output}/{task}",
            features="embedding",
            label="target",
            key=["vec_id"],
            size=EMBEDDING_SIZE,
        )
        best_strength = lit(result.holdout.tuning.strength).alias("best_strength")
        return result.predictions.withColumn("task", lit(task)).select(
            "task", "vec_id", "target", "split", best_strength, "margins", "prediction"
        )

    tasks = [
        partial(train_and_predict, "binary", when(label >= 0, label % 2), TEXT_SEARCH),
        partial(train_and_predict, "multiclass", label, STAY_SEARCH),
    ]
    binary_predictions, multiclass_predictions = run_concurrently(spark, tasks)
    return binary_predictions.union(multiclass_predictions)
