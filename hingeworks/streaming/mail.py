"""Streaming jobs for incoming mail, which may include late and duplicate messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from hingeworks.functions.dates import utc_date
from hingeworks.plans.text_classifier import TextModel
from hingeworks.storage.tables import KeyedTable
from hingeworks.streaming.job import StreamingJob, upsert_changes


class MailScoringJob(StreamingJob):
    """Writes one score per message to ``verdicts``, a Parquet table partitioned by ``prediction``.

    Duplicates can arrive at any time, so every message ID is kept in state indefinitely.
    """

    SCHEMA = "message_id bigint, mailbox string, margin double, prediction int"

    def __init__(self, arrivals: DataFrame, model: TextModel, output: str):
        super().__init__(arrivals.sparkSession, output)
        self.arrivals = arrivals
        self.model = model

    def writers(self) -> dict[str, DataStreamWriter]:
        messages_df = self.arrivals.select("message_id", "mailbox", "content")
        # Score before deduplicating to avoid shuffling the message text.
        predictions_df = self.model.score(messages_df, "content").dropDuplicates(
            ["message_id"]
        )
        writer = predictions_df.writeStream.format("parquet").partitionBy("prediction")
        return {"verdicts": writer.option("path", f"{self.output}/verdicts")}

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.output}/verdicts")


class DailySpamRateJob(StreamingJob):
    """Maintains the spam rate per mailbox and UTC send date.

    Sender clocks are unreliable, so a message is counted only if it arrives within ``max_delay``
    after its ``sent_at``. Other messages are quarantined in the Parquet table ``set_aside``.

    There is no watermark, so a file backfilled months later is still counted and deduplicated.
    The trade-off is that every message ID is kept in state indefinitely.
    """

    def __init__(
        self,
        arrivals: DataFrame,
        model: TextModel,
        output: str,
        max_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(arrivals.sparkSession, output)
        self.arrivals = arrivals
        self.model = model
        self.max_delay = max_delay

    def writers(self) -> dict[str, DataStreamWriter]:
        validated_df = self.arrivals.withColumn("reason", self._reason_to_set_aside())
        sent_day = utc_date(col("sent_at")).alias("sent_day")
        rates_df = (
            self.model.score(validated_df.filter("reason IS NULL"), "content")
            .select("message_id", "mailbox", sent_day, "prediction")
            .dropDuplicates(["message_id"])
            .groupBy("mailbox", "sent_day")
            .agg(
                count("*").alias("messages"), F.sum("prediction").alias("spam_messages")
            )
            .withColumn("spam_rate", expr("spam_messages / messages"))
        )
        rejected_df = validated_df.filter("reason IS NOT NULL").dropDuplicates(
            ["message_id"]
        )
        quarantine_writer = rejected_df.writeStream.format("parquet").option(
            "path", f"{self.output}/set_aside"
        )
        return {
            "rates": upsert_changes(rates_df, self._rates()),
            "set_aside": quarantine_writer,
        }

    def result(self) -> DataFrame:
        return self._rates().read().drop("batch")

    def _rates(self) -> KeyedTable:
        return self.keyed_table("rates", ["mailbox", "sent_day"], ["batch"])

    def _reason_to_set_aside(self) -> Column:
        delay_micros = unix_micros("arrived_at") - unix_micros("sent_at")
        return (
            when(delay_micros.isNull(), "undated")
            .when(delay_micros < 0, "dated ahead")
            .when(
                delay_micros > self.max_delay // timedelta(microseconds=1), "too late"
            )
        )
