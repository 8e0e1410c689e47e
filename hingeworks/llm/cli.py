"""Run a corpus operator on a Parquet table and write the result to a new Parquet directory."""

import argparse
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from hingeworks.llm import (
    bpe,
    fingerprints,
    hmm,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    revisits,
    sharding,
    stored_models,
    top_k,
    warc,
)


def resolve_revisits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resolve WARC revisit ("not modified") records to their original page content."""
    return revisits.resolve_revisits(
        warc.parse_records(warc.read_records(spark, args.archive))
    )


def train_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language identification model on labelled documents and save it."""
    crf = language_id.train_language_crf(spark.read.parquet(args.documents))
    stored_models.save_language_crf(spark, crf, args.output)


def identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label documents word by word with a model that train-languages stored."""
    crf = stored_models.load_language_crf(spark, args.model)
    return language_id.identify_languages(spark.read.parquet(args.documents), crf)


def scan_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the license notices and mentions in each document."""
    return licenses.scan_licenses(spark.read.parquet(args.documents))


def fingerprint(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a bottom-k sketch of each document for similarity estimation."""
    return fingerprints.fingerprint_texts(spark.read.parquet(args.documents))


def deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(spark.read.parquet(args.documents))


def train_scorer(spark: SparkSession, args: Namespace) -> None:
    """Train a language model on trusted documents and save it."""
    model = hmm.train_language_model(spark.read.parquet(args.trusted))
    stored_models.save_language_model(spark, model, args.output)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score documents by how probable they are under a model that train-scorer stored."""
    model = stored_models.load_language_model(spark, args.model)
    return hmm.score_texts(spark.read.parquet(args.documents), model)


def mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop, repeat or truncate documents to match each source's target weight."""
    config = mixing.MixtureConfig(args.share, args.max_epochs)
    return config.mix(
        spark.read.parquet(args.documents), spark.read.parquet(args.weights)
    )


def tokenize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's byte-level BPE token ids."""
    vocabulary = bpe.Vocabulary.from_file(args.ranks)
    return bpe.encode_texts(spark.read.parquet(args.documents), vocabulary)


def shard(spark: SparkSession, args: Namespace) -> None:
    """Write documents to balanced shards, limiting reassignment when the shard count changes."""
    shard_table = sharding.ShardTable(range(args.shards))
    sharding.write_shards(spark.read.parquet(args.documents), shard_table, args.output)


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each query's exact top-k candidates by quantized inner product."""
    queries_df, candidates_df = (
        spark.read.parquet(path).withColumn("vector", top_k.quantize("embedding"))
        for path in (args.queries, args.candidates)
    )
    return top_k.top_k(queries_df, candidates_df, args.k)


_COMMANDS = {
    resolve_revisits: ("archive",),
    train_languages: ("documents",),
    identify_languages: ("model", "documents"),
    scan_licenses: ("documents",),
    fingerprint: ("documents",),
    deduplicate: ("documents",),
    train_scorer: ("trusted",),
    score: ("model", "documents"),
    mix: ("documents", "weights", "--share", "--max-epochs"),
    tokenize: ("documents", "ranks"),
    shard: ("documents", "--shards"),
    search: ("queries", "candidates", "--k"),
}

_ARGUMENTS = {
    "archive": {"help": "a WARC file, plain or gzipped, or a folder of them"},
    "documents": {"help": "table of doc_id, text, lang and source"},
    "trusted": {"help": "table with the text to learn from"},
    "model": {"help": "folder of a stored model; its newest version is used"},
    "weights": {"help": "table of source and weight"},
    "ranks": {"help": "local file with a base64 token and its rank on each line"},
    "queries": {"help": "table of vec_id and embedding"},
    "candidates": {"help": "table of vec_id and embedding"},
    "output": {
        "help": "new folder for the result; a model's folder may hold earlier versions"
    },
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "words of the mix per word of the input",
    },
    "--max-epochs": {
        "type": int,
        "default": 3,
        "help": "most times that a source is read",
    },
    "--shards": {"type": int, "default": 64, "help": "number of shards"},
    "--k": {"type": int, "default": 10, "help": "results per query"},
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hingeworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in (*arguments, "output"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)
    result_df = args.run(SparkSession.builder.getOrCreate(), args)
    if result_df is not None:
        result_df.write.parquet(args.output)
