"""Hashed term frequencies, TF-IDF and vocabulary statistics."""

from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    ln,
    min_by,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from hingeworks.functions.text import word_tokens
from hingeworks.functions.vectors import as_ml_vector
from hingeworks.operators.joins import lookup_join
from hingeworks.operators.rows import (
    limit_sketch_partitions,
    repartition_for_parallelism,
)

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB per group.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class TermHasher:
    """Counts a text's tokens in a fixed number of MurmurHash3 buckets, without a shuffle.

    ``legacy`` is the hash used by Spark ML before 3.0, which mixes trailing bytes differently.
    A model is only compatible with the variant it was trained on.
    """

    buckets: int = 1000
    variant: Literal["standard", "legacy"] = "standard"

    def __post_init__(self):
        if self.buckets < 1 or self.variant not in ("standard", "legacy"):
            raise ValueError(
                f"need a positive bucket count and a known hash variant, got {self}"
            )

    def vectors(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with a ``features`` struct of sorted ``indices`` and ``values``."""
        tokenized_df = repartition_for_parallelism(df).withColumn(
            "_tokens", word_tokens(col(text_col))
        )
        return self.count_tokens(tokenized_df.drop(text_col), "_tokens")

    def ml_vectors(self, df: DataFrame, text_col: str) -> DataFrame:
        """Like ``vectors``, but return ``features`` as a Spark ML sparse vector."""
        vector = as_ml_vector(col("features"), self.buckets)
        return self.vectors(df, text_col).withColumn("features", vector)

    def count_tokens(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Like ``vectors``, but for a column that is already tokenized."""
        if self.variant == "legacy":
            return self._count_with_sql_hash(df, tokens_col).drop(tokens_col)
        hashing_tf = HashingTF(
            inputCol=tokens_col, outputCol="_vector", numFeatures=self.buckets
        )
        features = unwrap_udt("_vector")
        return (
            hashing_tf.transform(df)
            .withColumn("features", features)
            .drop(tokens_col, "_vector")
        )

    def counts(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode ``vectors`` into one row per non-empty ``bucket``, with its ``term_count``."""
        entries = inline(arrays_zip("features.indices", "features.values"))
        return (
            self.vectors(df, text_col)
            .select("*", entries.alias("bucket", "term_count"))
            .withColumn("term_count", col("term_count").cast("bigint"))
            .drop("features")
        )

    def _count_with_sql_hash(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Hash with SQL ``hash`` (still the legacy variant), then count runs of sorted buckets."""
        sorted_buckets = col("_ordered")
        ends = col("_ends")
        buckets = transform(
            tokens_col, lambda token: pmod(F.hash(token), lit(self.buckets))
        )
        run_ends = transform(
            sorted_buckets,
            lambda bucket, i: when(~bucket.eqNullSafe(get(sorted_buckets, i + 1)), i),
        )
        lengths = transform(
            ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(-1))
        )
        features = struct(
            transform(ends, lambda end: sorted_buckets[end]).alias("indices"),
            lengths.cast("array<double>").alias("values"),
        )
        return (
            df.withColumn("_ordered", sort_array(buckets))
            .withColumn("_ends", array_compact(run_ends))
            .withColumn("features", features)
            .drop("_ordered", "_ends")
        )


def inverse_document_frequency(num_docs: int, doc_freq: np.ndarray) -> np.ndarray:
    return np.log((num_docs + 1) / (doc_freq + 1))


def tfidf(df: DataFrame, key_col: str, text_col: str, hasher: TermHasher) -> DataFrame:
    """Return ``(key_col, bucket, doc_freq, tfidf)``, with IDF ``ln((N + 1) / (doc_freq + 1))``."""
    counts_df = hasher.counts(df.select(key_col, text_col), text_col)
    num_docs = df.agg(count("*")).scalar()
    idf_df = (
        counts_df.groupBy("bucket")
        .agg(count("*").alias("doc_freq"))
        .withColumn("idf", ln((num_docs + 1) / (col("doc_freq") + 1)))
    )
    joined_df = lookup_join(
        counts_df, idf_df, ["bucket"], [key_col], lookup_bytes=32 * hasher.buckets
    )
    return joined_df.select(
        key_col, "bucket", "doc_freq", expr("term_count * idf").alias("tfidf")
    )


def bucket_contents(df: DataFrame, text_col: str, hasher: TermHasher) -> DataFrame:
    """Return the number of colliding tokens and the most frequent token per non-empty bucket."""
    vocabulary_df = (
        repartition_for_parallelism(df)
        .select(explode(word_tokens(col(text_col))).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("uses"))
    )
    hashed_df = hasher.count_tokens(
        vocabulary_df.withColumn("alone", array("token")), "alone"
    )
    return hashed_df.groupBy(col("features.indices")[0].alias("bucket")).agg(
        count("*").alias("distinct_tokens"),
        F.sum("uses").alias("occurrences"),
        min_by("token", struct(-col("uses"), "token")).alias("top_token"),
        F.max("uses").alias("top_occurrences"),
    )


def vocabulary_sizes(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return exact text and token counts and approximate distinct tokens, per group and overall.

    The ``overall`` row merges the per-group sketches, so the input is scanned only once.
    """
    exploded_tokens = posexplode_outer(word_tokens(col(text_col))).alias("at", "token")
    tokens_df = repartition_for_parallelism(limit_sketch_partitions(df)).select(
        group_col, exploded_tokens
    )
    # Hash the tokens first because the sketch ignores empty strings.
    token_hash = when(col("token").isNotNull(), xxhash64("token"))
    group_stats_df = tokens_df.groupBy(group_col).agg(
        count_if(coalesce("at", lit(0)) == 0).alias("texts"),
        count("token").alias("tokens"),
        hll_sketch_agg(token_hash, SKETCH_PRECISION).alias("sketch"),
    )
    return group_stats_df.rollup(group_col).agg(
        (grouping(group_col) == 1).alias("overall"),
        F.sum("texts").alias("texts"),
        F.sum("tokens").alias("tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_tokens"),
    )
