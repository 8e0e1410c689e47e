"""Score, evaluate and explain the pretrained spam models."""

from pyspark.sql import DataFrame, SparkSession

from hingeworks.plans import spam_models
from hingeworks.queries import sql_parts
from hingeworks.queries.inputs import read_labelled_mail
from hingeworks.sources.tables import read_table


def score_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin and prediction for each incoming message under every stored model."""
    arrivals = read_table(spark, folder, "mail_arrivals")
    models = read_table(spark, folder, "spam_models")
    return spam_models.score_with_every_model(
        arrivals, ["message_id"], "content", models
    )


MESSAGE_SCORES_SQL = f"""
WITH {sql_parts.mail_margins("(SELECT DISTINCT * FROM mail_arrivals)", "message_id")}
SELECT message_id, model_id, margin, (margin > 0)::INT AS prediction FROM margins
"""


def evaluate_spam_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored model's confusion matrix, error rate and ROC AUC on all labelled mail."""
    models = read_table(spark, folder, "spam_models")
    return spam_models.evaluate_models(read_labelled_mail(spark, folder), models)


MODEL_QUALITY_SQL = f"""
WITH {sql_parts.LABELLED_FILES},
samples AS (SELECT * FROM labelled_files WHERE label IN (0, 1)),
{sql_parts.mail_margins("samples", "file_name")},
counts AS (
    SELECT model_id,
           count(*) FILTER (label = 1 AND margin > 0) AS true_pos,
           count(*) FILTER (label = 0 AND margin > 0) AS false_pos,
           count(*) FILTER (label = 0 AND margin <= 0) AS true_neg,
           count(*) FILTER (label = 1 AND margin <= 0) AS false_neg,
           avg((label <> (margin > 0)::INT)::INT) AS error
    FROM (SELECT model_id FROM spam_models) LEFT JOIN margins USING (model_id) GROUP BY ALL
)
SELECT counts.*, roc_area
FROM counts LEFT JOIN ({sql_parts.roc_auc_by_group("margins", "model_id")}) USING (model_id)
"""


def explain_spam_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the tokens and hash collisions for each bucket weight of the latest model."""
    model = spam_models.get_latest_model(read_table(spark, folder, "spam_models"))
    return spam_models.explain_buckets(
        read_table(spark, folder, "mail_files"), "content", model
    )


BUCKET_WORDS_SQL = f"""
WITH {sql_parts.hashed_tokens("mail_files", "file_name")},
vocabulary AS (SELECT bucket, token, count(*) AS uses FROM hashed GROUP BY ALL),
newest AS (
    SELECT unnest(range(1000))::INT AS bucket, unnest(weights) AS weight
    FROM spam_models WHERE model_id = (SELECT max(model_id) FROM spam_models)
)
SELECT bucket, weight, count(token) AS distinct_tokens,
       coalesce(sum(uses), 0)::BIGINT AS occurrences,
       first(token ORDER BY uses DESC, token) AS top_token,
       coalesce(max(uses), 0) AS top_occurrences
FROM newest LEFT JOIN vocabulary USING (bucket) GROUP BY ALL
"""
