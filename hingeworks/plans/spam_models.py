"""Apply, evaluate and explain pretrained spam models: ``(model_id, intercept, weights)`` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
)

from hingeworks.functions.vectors import nested_literal, sparse_dot
from hingeworks.learning.model import LinearModel
from hingeworks.operators import roc
from hingeworks.operators.terms import TermHasher, bucket_contents
from hingeworks.plans.text_classifier import LabelledTexts, TextModel, predict_label
from hingeworks.storage.scratch import stage

# Inline up to this many weights in the query plan. Above that, join them to the term counts.
MAX_INLINED_WEIGHTS = 100_000
# Number of salt values per bucket in that join, to mitigate skew.
BUCKET_SALTS = 64

_MODELS_TYPE = (
    "array<struct<model_id: bigint, intercept: double, weights: array<double>>>"
)


def get_latest_model(models_df: DataFrame) -> TextModel:
    """Return the model with the highest ``model_id``."""
    row = models_df.orderBy(desc("model_id")).first()
    if row is None:
        raise ValueError("the table of spam models is empty")
    return TextModel(
        LinearModel.of(row.weights, row.intercept), TermHasher(len(row.weights))
    )


def score_with_every_model(
    df: DataFrame,
    key: Sequence[str],
    text: str,
    models_df: DataFrame,
    hasher: TermHasher = TermHasher(),
    copies: bool = True,
) -> DataFrame:
    """Return one ``margin`` and ``prediction`` per ``key`` and ``model_id``.

    Rows sharing a key must be duplicates. If keys are unique, ``copies=False`` saves a shuffle.
    """
    vectors = hasher.vectors(df.select(*key, text), text)
    max_inlined_models = MAX_INLINED_WEIGHTS // hasher.buckets
    model_rows = models_df.select("model_id", "intercept", "weights").take(
        max_inlined_models + 1
    )
    if len(model_rows) <= max_inlined_models:
        margins_df = _margins_inline(
            vectors, key, [model.asDict() for model in model_rows]
        )
        # Duplicates get identical scores, so deduplicate after scoring to avoid shuffling the text.
        margins_df = margins_df.distinct() if copies else margins_df
    else:
        vectors = vectors.dropDuplicates(list(key)) if copies else vectors
        margins_df = _margins_by_join(vectors, key, models_df)
    return margins_df.withColumn("prediction", predict_label(col("margin")))


def evaluate_models(mail: LabelledTexts, models_df: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix, error rate and ROC AUC on labelled mail."""
    key_cols = [mail.key, "label"]
    scored_df = score_with_every_model(
        mail.narrow(), key_cols, mail.text, models_df, copies=False
    )
    scored_df = stage(scored_df.drop(mail.key), "margins")
    outcomes = {
        "true_pos": (1, 1),
        "false_pos": (0, 1),
        "true_neg": (0, 0),
        "false_neg": (1, 0),
    }
    counts_df = scored_df.groupBy("model_id").agg(
        *[
            count_if(expr(f"label = {label} AND prediction = {prediction}")).alias(
                outcome
            )
            for outcome, (label, prediction) in outcomes.items()
        ],
        avg(expr("int(label != prediction)")).alias("error"),
    )
    auc_df = roc.roc_area(scored_df, ["model_id"]).select("model_id", "roc_area")
    metrics_df = models_df.select("model_id").join(
        counts_df.join(auc_df, "model_id"), "model_id", "left"
    )
    return metrics_df.fillna(0, list(outcomes))


def explain_buckets(df: DataFrame, text: str, model: TextModel) -> DataFrame:
    """Return each bucket's weight with statistics on the tokens that hash to it."""
    weights = nested_literal(model.linear.weights[0].tolist(), "array<double>")
    weights_df = df.sparkSession.tvf.posexplode(weights).toDF("bucket", "weight")
    joined_df = weights_df.join(
        bucket_contents(df, text, model.hasher), "bucket", "left"
    )
    return joined_df.fillna(0, ["distinct_tokens", "occurrences", "top_occurrences"])


def _margins_inline(
    vectors: DataFrame, key: Sequence[str], models: list[dict]
) -> DataFrame:
    def score(model: Column) -> Column:
        margin = model["intercept"] + sparse_dot(col("features"), model["weights"])
        return struct(model["model_id"].alias("model_id"), margin.alias("margin"))

    scores = transform(nested_literal(models, _MODELS_TYPE), score)
    return vectors.select(*key, inline(scores))


def _margins_by_join(
    vectors: DataFrame, key: Sequence[str], models_df: DataFrame
) -> DataFrame:
    """Sum ``term_count * weight`` via a salted join. Bucket -1 (count 1) adds the intercept."""
    entries = "concat(array(-1), features.indices), concat(array(1D), features.values)"
    counts_df = vectors.select(
        *key,
        pmod(F.hash(*key), lit(BUCKET_SALTS)).alias("salt"),
        expr(f"inline(arrays_zip({entries})) AS (bucket, term_count)"),
    )
    weights_df = (
        models_df.select("model_id", posexplode(concat(array("intercept"), "weights")))
        .select(
            "model_id", (col("pos") - 1).alias("bucket"), col("col").alias("weight")
        )
        .withColumn("salt", explode(sequence(lit(0), lit(BUCKET_SALTS - 1))))
    )
    joined_df = counts_df.join(weights_df, ["bucket", "salt"])
    return joined_df.groupBy(*key, "model_id").agg(
        expr("sum(term_count * weight) AS margin")
    )
