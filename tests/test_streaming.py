"""Test streaming jobs across restarts and batch replays, using synthetic mail and records."""

import os
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hingeworks.learning.model import LinearModel
from hingeworks.operators.terms import TermHasher
from hingeworks.plans.stay_length import StayModel
from hingeworks.plans.text_classifier import TextModel
from hingeworks.sources.tables import read_stream
from hingeworks.storage.tables import VersionedTable, load
from hingeworks.streaming.labels import LabelUpsertJob
from hingeworks.streaming.mail import DailySpamRateJob, MailScoringJob
from hingeworks.streaming.retraining import SpamRetrainingJob
from hingeworks.streaming.stays import LatestPredictionsJob, MonthlyForecastErrorJob
from tests import made_up
from tests.made_up import START_TIME
from tests.support import table, collect_sorted_tuples

HOUR = timedelta(hours=1)
# Every token has weight 1, so a message with two or more tokens is classified as spam.
LENGTH_MODEL = TextModel(LinearModel.of([1.0], -1.0), TermHasher(buckets=1))


class FileStreamSource:
    """A streaming input directory for one table, where each file becomes one micro-batch."""

    def __init__(self, spark, base_dir: Path, name: str):
        self.spark = spark
        self.name = name
        self.folder = base_dir / name
        self.numbers = count(1)
        self.folder.mkdir()

    def deliver(self, *rows: dict) -> None:
        file_number = next(self.numbers)
        temp_path = self.folder / f"_{file_number}"
        pq.write_table(table(self.spark, self.name, rows).toArrow(), temp_path)
        os.utime(temp_path, (file_number, file_number))
        temp_path.rename(self.folder / f"{file_number}.parquet")

    def stream(self):
        return read_stream(self.spark, str(self.folder), self.name, files_per_batch=1)


@pytest.fixture
def crash(monkeypatch):
    """Run a job and inject a failure after a table write, before the batch is committed."""

    def run_until_failure(job, table_name: str) -> None:
        original_write = VersionedTable.write

        def write_then_fail(target_table, *args, **properties):
            version = original_write(target_table, *args, **properties)
            if target_table.path.endswith(table_name):
                raise InterruptedError("died after writing")
            return version

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="died after writing"):
                job.catch_up()

    return run_until_failure


def make_message(message_id, content, sent_at=START_TIME, delay=HOUR, mailbox="box"):
    timestamps = {"sent_at": sent_at, "arrived_at": (sent_at or START_TIME) + delay}
    return {
        "message_id": message_id,
        "mailbox": mailbox,
        "content": content,
        **timestamps,
    }


def test_mail_scoring_writes_each_message_exactly_once(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, "mail_arrivals")
    source.deliver(
        make_message(1, "a b"),
        make_message(1, "a b"),
        make_message(2, None, None, mailbox=None),
    )
    source.deliver(make_message(3, "a b c", START_TIME + 900 * HOUR))
    MailScoringJob(source.stream(), LENGTH_MODEL, output).catch_up()
    source.deliver(make_message(1, "a b"), make_message(4, " "))

    result_df = MailScoringJob(source.stream(), LENGTH_MODEL, output).catch_up()
    assert collect_sorted_tuples(result_df) == [
        (1, "box", 1.0, 1),
        (2, None, 0.0, 0),
        (3, "box", 2.0, 1),
        (4, "box", -1.0, 0),
    ]
    partition_dirs = {path.name for path in Path(output).glob("verdicts/prediction*")}
    assert partition_dirs == {"prediction=0", "prediction=1"}


def test_daily_rates_exclude_invalid_timestamps_and_recover_from_crash(
    spark, tmp_path, output, crash
):
    source = FileStreamSource(spark, tmp_path, "mail_arrivals")
    future_dated = make_message(8, "a b", START_TIME + 9000 * HOUR, -8999 * HOUR)
    undated = make_message(9, "a b", None)
    source.deliver(
        make_message(1, "a b"),
        make_message(2, "a", mailbox=None),
        future_dated,
        undated,
    )
    crash(DailySpamRateJob(source.stream(), LENGTH_MODEL, output), "rates")
    source.deliver(
        make_message(1, "a b"),
        undated,
        make_message(3, "a", START_TIME + 24 * HOUR, 0 * HOUR),
    )
    delay_over_limit = 24 * HOUR + timedelta.resolution
    source.deliver(
        make_message(4, "a", delay=24 * HOUR),
        make_message(5, "a", delay=delay_over_limit),
    )
    DailySpamRateJob(source.stream(), LENGTH_MODEL, output).catch_up()
    source.deliver(make_message(6, "a b", START_TIME + 240 * HOUR))

    assert collect_sorted_tuples(
        DailySpamRateJob(source.stream(), LENGTH_MODEL, output).catch_up()
    ) == [
        (None, date(2026, 1, 1), 1, 0, 0.0),
        ("box", date(2026, 1, 1), 2, 1, 0.5),
        ("box", date(2026, 1, 2), 1, 0, 0.0),
        ("box", date(2026, 1, 11), 1, 1, 1.0),
    ]
    quarantined_df = spark.read.parquet(f"{output}/set_aside").select(
        "message_id", "reason"
    )
    assert collect_sorted_tuples(quarantined_df) == [
        (5, "too late"),
        (8, "dated ahead"),
        (9, "undated"),
    ]


def test_running_job_counts_or_quarantines_backfilled_mail(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, "mail_arrivals")
    for message_id, hours in enumerate([0, 900, 901]):
        source.deliver(make_message(message_id, "a", START_TIME + hours * HOUR))
    source.deliver(
        make_message(0, "a"), make_message(3, "a b"), make_message(4, "a", None)
    )
    job = DailySpamRateJob(source.stream(), LENGTH_MODEL, output)
    for query in job.start(state_partitions=1, processingTime="0 seconds"):
        query.processAllAvailable()
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
        query.stop()
    assert collect_sorted_tuples(job.result().select("messages", "spam_messages")) == [
        (2, 0),
        (2, 1),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/set_aside").select("message_id")
    ) == [(4,)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_upsert_handles_early_late_and_out_of_order_labels(
    spark, tmp_path, output, crash
):
    mail_source = FileStreamSource(spark, tmp_path, "mail_files")
    label_source = FileStreamSource(spark, tmp_path, "label_lines")

    def write_batch(file_names, lines_by_number):
        mail_source.deliver(*({"file_name": name} for name in file_names))
        label_source.deliver(
            *({"line_no": n, "line": line} for n, line in lines_by_number.items())
        )

    def make_job():
        return LabelUpsertJob(mail_source.stream(), label_source.stream(), output)

    write_batch(["TRAIN_1", "TRAIN_3", "note"], {5: "2,1", 6: "3,0", 7: "junk"})
    assert collect_sorted_tuples(make_job().catch_up())[0] == (
        "TRAIN_1",
        "1",
        None,
        None,
    )
    write_batch(["TRAIN_2", "TRAIN_4"], {8: "1,1", 9: "3,1"})
    crash(make_job(), "labels")
    crash(make_job(), "training_set")
    write_batch(["TRAIN_3 (2)"], {1: "3,0", 10: "1,x"})

    assert collect_sorted_tuples(make_job().catch_up()) == [
        ("TRAIN_1", "1", 1, 8),
        ("TRAIN_2", "2", 1, 5),
        ("TRAIN_3", "3", 1, 9),
        ("TRAIN_3 (2)", "3", 1, 9),
        ("TRAIN_4", "4", None, None),
        ("note", None, 0, None),
    ]
    assert collect_sorted_tuples(
        load(spark, f"{output}/rejected_label_lines").select("line_no")
    ) == [(7,), (10,)]


def test_only_a_newer_record_replaces_a_prediction(spark, tmp_path, output, crash):
    # Class c has a nonzero weight only at index c of the first flag, so the model predicts that flag's value.
    weights = [[float(index == c) for index in range(922)] for c in range(4)]
    model_row = {"model_id": 1, "intercepts": [0.5] * 4, "weights": weights}
    models_df = table(spark, "stay_models", [model_row])
    model = StayModel.newest_of(models_df, table(spark, "code_vectors", []))
    source = FileStreamSource(spark, tmp_path, "admissions")

    def make_event(event_id, stay_id, recorded_at, flag):
        ids = {"event_id": event_id, "stay_id": stay_id}
        return {**ids, "recorded_at": recorded_at, "dementia": flag}

    def make_job():
        return LatestPredictionsJob(source.stream(), model, output)

    source.deliver(
        make_event(1, 10, START_TIME, 1),
        make_event(2, 20, START_TIME, 1),
        make_event(3, 30, START_TIME, 255),
    )
    crash(make_job(), "predictions")
    source.deliver(
        make_event(4, 10, START_TIME - HOUR, 2),
        make_event(5, 10, None, 2),
        make_event(6, 20, START_TIME, 3),
    )
    source.deliver(
        make_event(7, 10, START_TIME + HOUR, -1),
        make_event(3, 30, START_TIME, 255),
        make_event(8, 40, None, None),
    )

    assert collect_sorted_tuples(make_job().catch_up()) == [
        (10, 1, None, 1, 1.5),
        (20, 6, None, 3, 1.5),
        (40, 8, None, 0, 0.5),
    ]
    assert collect_sorted_tuples(make_job().rejected().select("event_id", "flag")) == [
        (3, "dementia"),
        (7, "dementia"),
    ]


def test_late_arriving_stay_is_counted_in_its_discharge_month(
    spark, tmp_path, output, crash
):
    forecast_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 2, 0),
        (4, 3, 0),
        (5, 4, 0),
        (6, 3, None),
    ]
    forecasts_df = table(
        spark,
        "stay_forecasts",
        [
            {
                "forecast_id": n,
                "stay_id": stay_id,
                "forecaster": "ward",
                "predicted_class": prediction,
            }
            for n, stay_id, prediction in forecast_rows
        ],
    )
    source = FileStreamSource(spark, tmp_path, "stays")
    undated = {"stay_id": 4, "stay_days": 3}
    source.deliver(
        {"stay_id": 1, "stay_days": 3, "discharged_at": START_TIME - HOUR}, undated
    )
    crash(
        MonthlyForecastErrorJob(source.stream(), forecasts_df, output), "monthly_error"
    )
    source.deliver(
        {"stay_id": 2, "stay_days": 3, "discharged_at": START_TIME + 2400 * HOUR}
    )
    source.deliver(
        {"stay_id": 3, "stay_days": 80, "discharged_at": START_TIME - 2 * HOUR}
    )

    assert collect_sorted_tuples(
        MonthlyForecastErrorJob(source.stream(), forecasts_df, output).catch_up()
    ) == [
        ("ward", date(2025, 12, 1), 3, 2, 2 / 3),
        ("ward", date(2026, 4, 1), 1, 0, 0.0),
    ]


def test_retraining_evaluates_each_batch_before_training_on_it(
    spark, tmp_path, output, crash
):
    files, lines = made_up.generate_mail(300)
    # Invert the labels from the third batch onward.
    lines[100:] = [
        {"line_no": n + 1, "line": f"{n},{1 - n % 2}"} for n in range(100, 300)
    ]
    mail_source = FileStreamSource(spark, tmp_path, "mail_files")
    label_source = FileStreamSource(spark, tmp_path, "label_lines")
    label_source.deliver(*lines)

    def make_job():
        return SpamRetrainingJob(
            mail_source.stream(), label_source.stream(), output, retention=0.1
        )

    mail_source.deliver(*files[:50])
    crash(make_job(), "model")
    for batch in (
        files[50:100],
        [{"file_name": "TRAIN_unlabelled"}],
        files[100:200],
        files[200:],
    ):
        mail_source.deliver(*batch)

    history_df = (
        make_job()
        .catch_up()
        .select("version", "samples_seen", "test_error", "test_roc_area")
    )
    assert collect_sorted_tuples(history_df) == [
        (0, 50, None, None),
        (1, 100, 0, 1),
        (3, 200, 1, 0),
        (4, 300, 0, 1),
    ]
    first_model, latest_model = (
        TextModel.load(spark, make_job().model_path, version) for version in (0, None)
    )
    assert (first_model.linear.weights * latest_model.linear.weights).sum() < 0


def test_retraining_buffers_mail_until_labelled_and_both_classes_are_present(
    spark, tmp_path, output
):
    files, lines = made_up.generate_mail(60)
    mail_source = FileStreamSource(spark, tmp_path, "mail_files")
    label_source = FileStreamSource(spark, tmp_path, "label_lines")
    job = SpamRetrainingJob(mail_source.stream(), label_source.stream(), output)
    (query,) = job.start(processingTime="0 seconds")

    def process_batch(source: FileStreamSource, rows) -> tuple:
        source.deliver(*rows)
        query.processAllAvailable()
        pending_counts = dict(job.waiting().groupBy("state").count().collect())
        return [row.samples for row in job.result().collect()], pending_counts

    try:
        assert process_batch(mail_source, files) == ([], {"unlabelled": 60})
        assert process_batch(label_source, lines[:20]) == ([20], {"unlabelled": 40})
        assert process_batch(label_source, lines[21::2]) == (
            [20],
            {"unlabelled": 20, "held": 20},
        )
        assert process_batch(label_source, lines[:40:2]) == (
            [20, 30],
            {"unlabelled": 10},
        )
    finally:
        query.stop()
