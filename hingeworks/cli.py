"""Train, test, publish and apply spam and length-of-stay classifiers on Spark."""

import argparse
import logging
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hingeworks.functions import sampling
from hingeworks.operators.terms import TermHasher
from hingeworks.plans import admissions, spam, stay_length
from hingeworks.plans.stay_files import STAY_FILE_FORMAT, upsert_stays
from hingeworks.plans.text_classifier import TEXT_SEARCH, TextModel
from hingeworks.sources.tables import read_stream, read_path
from hingeworks.storage.tables import store
from hingeworks.streaming.job import StreamingJob
from hingeworks.streaming.labels import LabelUpsertJob
from hingeworks.streaming.mail import DailySpamRateJob, MailScoringJob
from hingeworks.streaming.retraining import SpamRetrainingJob
from hingeworks.streaming.stays import LatestPredictionsJob, MonthlyForecastErrorJob


def classify_mail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune a spam classifier on 70% of a mail folder and test it on the rest."""
    result = spam.classify_mail_folder(
        spark,
        args.mail_folder,
        args.label_file,
        args.output,
        hasher=TermHasher(args.buckets, args.hash),
        seed=sampling.DEFAULT_SEED if args.seed is None else args.seed,
        search=replace(TEXT_SEARCH, strict=args.strict),
    )
    report_df = result.holdout.summary(spark).withColumn(
        "scored", lit(result.holdout.tuning.scored)
    )
    return store(report_df, f"{args.output}/report")


def publish_spam_model(spark: SparkSession, args: Namespace) -> None:
    """Tune a spam classifier on an entire mail folder and publish it."""
    files_df, label_lines_df = spam.read_mail(spark, args.mail_folder, args.label_file)
    print(
        spam.publish_model(
            files_df, label_lines_df, args.output, TermHasher(args.buckets, args.hash)
        )
    )


def score_mail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify received mail with a published model."""
    arrivals_df = read_path(spark, args.mail_arrivals, "mail_arrivals")
    predictions_df = spam.score_with_published_model(
        arrivals_df, args.model, args.output
    )
    return predictions_df.groupBy("prediction").count()


def classify_stays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune a length-of-stay classifier on 70% of the patient records and test it on the rest."""
    header_names = dict(pair.split("=", 1) for pair in args.column)
    file_format = replace(
        STAY_FILE_FORMAT, optional=("stay_id", "hospital_id"), header_names=header_names
    )
    seed = sampling.generate_seed() if args.seed is None else args.seed
    search_config = replace(stay_length.STAY_SEARCH, strict=args.strict)
    result = stay_length.classify_stay_files(
        spark,
        args.patient_files,
        args.output,
        layout=file_format,
        seed=seed,
        search=search_config,
    )
    return store(result.report(spark), f"{args.output}/report")


def merge_stays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert incoming records into the stays table."""
    lines_df = read_path(spark, args.stay_file_lines, "stay_file_lines")
    merged_df = upsert_stays(
        read_path(spark, args.stays, "stays"), lines_df, args.output
    )
    return merged_df.groupBy("origin").count()


def publish_stay_model(spark: SparkSession, args: Namespace) -> None:
    """Fit the length-of-stay model on all completed stays and publish it."""
    print(stay_length.publish_model(read_path(spark, args.stays, "stays"), args.output))


def score_admissions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict length of stay for admissions with a published model."""
    admissions_df = read_path(spark, args.admissions, "admissions")
    predictions_df = admissions.score_with_published_model(
        admissions_df, args.model, args.output
    )
    return predictions_df.groupBy("predicted_class").count()


def stream_verdicts(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Score incoming messages and write each one once, by predicted class."""
    model = TextModel.load(spark, args.model)
    return MailScoringJob(
        _read_feed_from_args(spark, args, "mail_arrivals"), model, args.output
    )


def stream_spam_rate(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Maintain the daily spam rate for each mailbox."""
    model = TextModel.load(spark, args.model)
    return DailySpamRateJob(
        _read_feed_from_args(spark, args, "mail_arrivals"), model, args.output
    )


def stream_labels(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Upsert training set labels as mail files and label lines arrive."""
    files_df = _read_feed_from_args(spark, args, "mail_files")
    label_lines_df = _read_feed_from_args(spark, args, "label_lines")
    return LabelUpsertJob(files_df, label_lines_df, args.output)


def stream_retraining(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Evaluate and update the spam model on each batch of labelled mail."""
    files_df = _read_feed_from_args(spark, args, "mail_files")
    label_lines_df = _read_feed_from_args(spark, args, "label_lines")
    return SpamRetrainingJob(files_df, label_lines_df, args.output)


def stream_admissions(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Maintain the latest length-of-stay prediction for each patient."""
    model = stay_length.StayModel.load(spark, args.model)
    return LatestPredictionsJob(
        _read_feed_from_args(spark, args, "admissions"), model, args.output
    )


def stream_forecast_error(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Update each forecaster's monthly error as stays end."""
    forecasts_df = read_path(spark, args.stay_forecasts, "stay_forecasts")
    return MonthlyForecastErrorJob(
        _read_feed_from_args(spark, args, "stays"), forecasts_df, args.output
    )


_HASHING_OPTIONS = "--buckets", "--hash"
_STREAMING_OPTIONS = "--files-per-batch", "--every"

_COMMANDS = {
    classify_mail: (
        "mail_folder",
        "label_file",
        *_HASHING_OPTIONS,
        "--seed",
        "--strict",
    ),
    publish_spam_model: ("mail_folder", "label_file", *_HASHING_OPTIONS),
    score_mail: ("mail_arrivals", "model"),
    classify_stays: ("patient_files", "--column", "--seed", "--strict"),
    merge_stays: ("stays", "stay_file_lines"),
    publish_stay_model: ("stays",),
    score_admissions: ("admissions", "model"),
    stream_verdicts: ("mail_arrivals", "model", *_STREAMING_OPTIONS),
    stream_spam_rate: ("mail_arrivals", "model", *_STREAMING_OPTIONS),
    stream_labels: ("mail_files", "label_lines", *_STREAMING_OPTIONS),
    stream_retraining: ("mail_files", "label_lines", *_STREAMING_OPTIONS),
    stream_admissions: ("admissions", "model", *_STREAMING_OPTIONS),
    stream_forecast_error: ("stays", "stay_forecasts", *_STREAMING_OPTIONS),
}

# Any argument not listed here is the path to the Parquet table of the same name.
_ARGUMENTS = {
    "mail_folder": {"help": "folder of mail files, read with its subfolders"},
    "label_file": {"help": "file of id,label lines"},
    "patient_files": {
        "help": "a ';'-separated file with a header, or a folder of them"
    },
    "model": {"help": "path that a publish command printed"},
    "output": {
        "help": "folder for the job's tables; a rerun adds versions and deletes nothing"
    },
    "--buckets": {
        "type": int,
        "default": TermHasher().buckets,
        "help": "number of term buckets",
    },
    "--hash": {
        "choices": ("standard", "legacy"),
        "default": "standard",
        "help": "term hash",
    },
    "--seed": {
        "type": int,
        "help": "seed of the split; else fixed for mail and fresh for stays",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if a validation fold can't be scored",
    },
    "--column": {
        "action": "append",
        "default": [],
        "metavar": "NAME=HEADER",
        "help": "what the files' header calls a column",
    },
    "--files-per-batch": {"type": int, "help": "most feed files in one micro-batch"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute'; else catch up",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hingeworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        summary = handler.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary
        )
        subparser.set_defaults(run=handler)
        for name in (*arguments, "output"):
            subparser.add_argument(
                name, **_ARGUMENTS.get(name, {"help": f"Parquet table {name}"})
            )
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hingeworks").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"hingeworks {args.run.__name__}")
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    result = args.run(spark, args)
    if isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, StreamingJob) and args.every:
        result.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    elif isinstance(result, StreamingJob):
        result.catch_up()


def _read_feed_from_args(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return read_stream(
        spark, getattr(args, table_name), table_name, args.files_per_batch
    )
