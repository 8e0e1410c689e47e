"""Run the corpus operators with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from hingeworks.llm import (
    bpe,
    hmm,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    sharding,
    top_k,
)
from hingeworks.operators.rows import repartition_for_parallelism
from hingeworks.storage.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 64


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )


def held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` deterministic folds as the holdout set, to exclude from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(folder, VOCABULARY_FILE))


def token_digests() -> list[Column]:
    """Return SHA-256 columns for the token ids and decoded bytes from ``bpe.round_trip``."""
    return [
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding").alias("vector"))
    neighbours = top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def tokenize_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = bpe.round_trip(
        read_documents(spark, folder), load_vocabulary(tokenizer_dir)
    )
    return encoded.select("doc_id", "n_tokens", *token_digests())


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 6/7 of the corpus."""
    docs = read_documents(spark, folder).select(
        "doc_id", held_out(7).alias("held_out"), "text"
    )
    model = hmm.train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return hmm.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    docs = read_documents(spark, folder)
    plan = mixing.MixtureConfig().plan(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def shard_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as 64 shards and return each stored document's shard, size and digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shard_table = sharding.ShardTable(range(SHARDS))
    stored = sharding.write_shards(
        docs, shard_table, output or new_scratch_path(spark, "shards")
    )
    text = coalesce("text", lit(""))
    n_bytes = octet_length(text).cast("long").alias("n_bytes")
    return stored.select(
        "doc_id", "shard", n_bytes, sha2(text, 256).alias("text_sha256")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document mentions or contains, and its license text coverage."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        col("coverage").alias("score"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and switch count with a CRF trained on 3/4 of the labels."""
    docs = read_documents(spark, folder).withColumn("held_out", held_out(4))
    model = language_id.train_language_crf(docs.filter("NOT held_out"))
    n_switches = greatest(size("spans") - 1, lit(0)).alias("n_switches")
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_switches)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

_DOCUMENT_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS ({_DOCUMENT_WORDS_SQL}), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, n AS n_shingles, min(node) AS component_id, min(node) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
