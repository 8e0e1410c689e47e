"""Tokenization and term features for the training mail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from hingeworks.functions.text import word_tokens
from hingeworks.operators import terms
from hingeworks.plans import spam
from hingeworks.queries import sql_parts
from hingeworks.queries.inputs import read_mail_tables
from hingeworks.sources.tables import read_table
from hingeworks.storage.scratch import new_scratch_path


def tokenize_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Split each email on whitespace into lowercase tokens."""
    tokens = word_tokens(col("content")).alias("tokens")
    tokenized_df = read_table(spark, folder, "mail_files").select("file_name", tokens)
    return tokenized_df.withColumn("token_count", size("tokens"))


MAIL_TOKENS_SQL = f"""
SELECT *, len(tokens)::INT AS token_count
FROM (SELECT file_name, {sql_parts.tokens("content")} AS tokens FROM mail_files)
"""


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each email's tokens in 1000 hash buckets to produce the spam classifier's features."""
    return terms.TermHasher().counts(_read_mail_contents(spark, folder), "content")


TERM_COUNTS_SQL = f"""
WITH {sql_parts.hashed_tokens("mail_files", "file_name")}
SELECT file_name, bucket, count(*) AS term_count FROM hashed GROUP BY ALL
"""


def hashed_term_counts_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hashed term counts with Spark 2's hash function, for models trained with it."""
    return terms.TermHasher(variant="legacy").counts(
        _read_mail_contents(spark, folder), "content"
    )


LEGACY_TERM_COUNTS_SQL = f"""
WITH {sql_parts.hashed_tokens("mail_files", "file_name", legacy=True)}
SELECT file_name, bucket, count(*) AS term_count FROM hashed GROUP BY ALL
"""


def hashed_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hashed term counts weighted by inverse document frequency (TF-IDF)."""
    return terms.tfidf(
        _read_mail_contents(spark, folder), "file_name", "content", terms.TermHasher()
    )


TFIDF_SQL = f"""
SELECT file_name, bucket, doc_freq,
       term_count * ln(((SELECT count(*) FROM mail_files) + 1) / (doc_freq + 1)) AS tfidf
FROM (SELECT *, count(*) OVER (PARTITION BY bucket) AS doc_freq FROM ({TERM_COUNTS_SQL}))
"""


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct token counts per mailbox and overall, for sizing the hash space."""
    files = read_table(spark, folder, "mail_files")
    return terms.vocabulary_sizes(files, "mailbox", "content").selectExpr(
        "if(overall, 'all', 'mailbox') AS scope",
        "if(overall, '', mailbox) AS mailbox",
        "texts AS file_count",
        "tokens AS token_count",
        "distinct_tokens",
    )


def mail_feature_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the labels and term vectors of emails with a valid label."""
    output = output or new_scratch_path(spark, "mail-features")
    return spam.build_feature_table(*read_mail_tables(spark, folder), output)


MAIL_FEATURES_SQL = f"""
WITH {sql_parts.LABELLED_FILES},
vectors AS (
    SELECT file_name, list(bucket ORDER BY bucket) AS buckets,
           list(term_count::INT ORDER BY bucket) AS counts
    FROM ({TERM_COUNTS_SQL}) GROUP BY ALL
)
SELECT file_name, label, coalesce(buckets, []) AS buckets, coalesce(counts, []) AS counts
FROM labelled_files LEFT JOIN vectors USING (file_name) WHERE label IN (0, 1)
"""


def _read_mail_contents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mail_files").select("file_name", "content")
