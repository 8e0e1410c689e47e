"""Train embeddings for frequent codes with Spark ML's Word2Vec."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit

from hingeworks.concurrency import run_concurrently
from hingeworks.functions.sampling import DEFAULT_SEED
from hingeworks.functions.text import list_codes
from hingeworks.operators.embeddings import unpivot_code_lists
from hingeworks.storage.scratch import stage

log = logging.getLogger(__name__)

_CODES_PER_PARTITION = 25_000
# Word2Vec holds two float matrices, plus a broadcast copy and a collected copy of each.
_MODEL_BYTES_PER_VALUE = 24


@dataclass(frozen=True)
class SkipGramConfig:
    """Embedding hyperparameters; the defaults match Word2Vec's.

    Word2Vec averages results across partitions, so ``partitions`` affects the vectors. By default
    it scales with the square root of a list column's code occurrences, regardless of cluster size.
    """

    dimensions: int = 100
    window: int = 5
    min_count: int = 5
    passes: int = 1
    step_size: float = 0.025
    piece_length: int = 1000
    seed: int = DEFAULT_SEED
    partitions: int | None = None

    def partitions_for(self, occurrences: int) -> int:
        return self.partitions or math.ceil(
            math.sqrt(occurrences / _CODES_PER_PARTITION)
        )


def learn_code_vectors(
    rows: DataFrame,
    list_cols: Sequence[str],
    settings: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Train one model per list column and return ``(list_name, code, occurrences, embedding)``.

    Every code that occurs at least ``min_count`` times is embedded. A column with no such code logs
    a warning and produces no rows. The settings and each column's partition count are stored as
    metadata on ``embedding``. Raises ``MemoryError`` before training if the models would not fit in
    driver memory.
    """
    counts_df = (
        unpivot_code_lists(rows, list_cols)
        .select("list_name", explode_outer("codes").alias("code"))
        .groupBy("list_name", "code")
        .agg(F.count("code").alias("occurrences"))
    )
    vocab_df = stage(
        counts_df.filter(col("occurrences") >= settings.min_count), "vocabulary"
    )
    vocab_stats = (
        vocab_df.groupBy("list_name")
        .agg(F.count("*").alias("codes"), F.sum("occurrences").alias("occurrences"))
        .collect()
    )
    for name in sorted(set(list_cols) - {row.list_name for row in vocab_stats}):
        log.warning(
            "no code occurs %d times in %s; it gets no vectors",
            settings.min_count,
            name,
        )
    if not vocab_stats:
        return vocab_df.withColumn("embedding", lit(None).cast("array<float>"))

    _require_memory(rows.sparkSession, sum(row.codes for row in vocab_stats), settings)
    partitions = {
        row.list_name: settings.partitions_for(row.occurrences) for row in vocab_stats
    }
    training_jobs = [
        partial(_train_list_embeddings, rows, name, count, settings)
        for name, count in partitions.items()
    ]
    vectors_df = reduce(
        DataFrame.union, run_concurrently(rows.sparkSession, training_jobs)
    )
    vectors_df = vectors_df.withMetadata(
        "embedding", asdict(settings) | {"partitions": partitions}
    )
    return stage(vocab_df.join(vectors_df, ["list_name", "code"]), "code-vectors")


def _require_memory(
    spark: SparkSession, vocab_size: int, settings: SkipGramConfig
) -> None:
    required_bytes = vocab_size * settings.dimensions * _MODEL_BYTES_PER_VALUE
    if required_bytes > spark._jvm.java.lang.Runtime.getRuntime().maxMemory():
        raise MemoryError(
            f"vectors for {vocab_size} codes need about {required_bytes / 2**30:.1f} GiB;"
            " raise spark.driver.memory or min_count, or lower dimensions"
        )


def _train_list_embeddings(
    rows: DataFrame, name: str, partitions: int, settings: SkipGramConfig
) -> DataFrame:
    sentences_df = rows.filter(col(name) != "").select(
        list_codes(col(name)).alias("codes")
    )
    estimator = Word2Vec(
        inputCol="codes",
        vectorSize=settings.dimensions,
        windowSize=settings.window,
        minCount=settings.min_count,
        maxIter=settings.passes,
        stepSize=settings.step_size,
        maxSentenceLength=settings.piece_length,
        seed=settings.seed,
        numPartitions=partitions,
    )
    # Cache the input: Word2Vec reads it once to build the vocabulary and again to train.
    sentences_df.persist()
    try:
        model = estimator.fit(sentences_df)
    finally:
        sentences_df.unpersist()
    embedding = vector_to_array(col("vector"), "float32").alias("embedding")
    vectors_df = model.getVectors().coalesce(partitions)
    return vectors_df.select(
        lit(name).alias("list_name"), col("word").alias("code"), embedding
    )
