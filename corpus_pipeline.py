"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hingeworks.llm import bpe, language_id, mixing, near_duplicates
from hingeworks.llm.queries import (
    SOURCE_WEIGHTS,
    load_vocabulary,
    read_documents,
    token_digests,
)
from hingeworks.operators.rows import unique_column_name
from hingeworks.storage.scratch import stage

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language covers at least half of the words."""
    _set_default_arrow_batch_size(spark)
    return language_id.filter_by_language_score(
        docs, language_id.train_language_crf(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    _set_default_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat or truncate documents so each source has its target share of the words.

    A document sampled in multiple epochs appears once per epoch, with its original id.
    """
    epoch_col = unique_column_name(docs, "epoch")
    mixed_df = mixing.MixtureConfig().mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), epoch_col
    )
    return mixed_df.drop(epoch_col).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and the decoded text."""
    _set_default_arrow_batch_size(spark)
    encoded_df = bpe.round_trip(docs, load_vocabulary())
    return encoded_df.select(
        "doc_id", "n_tokens", *token_digests(), "lang", "source", "packed_ids"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, staging each one's result."""
    docs = read_documents(spark, sf_dir)
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a limit is already set.

    Each task needs many times its batch size in off-heap memory, while the joins fill the heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 2 * 2**20)
