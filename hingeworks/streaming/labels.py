"""Keep training set labels up to date as files and label lines arrive independently."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from hingeworks.concurrency import run_concurrently
from hingeworks.operators.joins import measure, filter_by_keys
from hingeworks.plans.mail_labels import (
    join_labels,
    latest_labels,
    mail_id,
    parse_label_lines,
)
from hingeworks.streaming.job import StreamingJob


class LabelledMailJob(StreamingJob):
    """Base job that consumes a stream of mail files and a stream of label lines.

    A file and its labels can arrive arbitrarily far apart, so no watermark could bound a
    stream-stream join. Instead, labels are stored in the ``labels`` table, sorted by mail ID, and
    each batch reads only the IDs it references. Newer lines always have a higher ``line_no``, so
    they can arrive out of order.
    """

    def __init__(self, files: DataFrame, lines: DataFrame, output: str):
        if not (files.isStreaming and lines.isStreaming):
            raise ValueError(
                "files and lines must both be streams, or later ones would be missed"
            )
        super().__init__(files.sparkSession, output)
        self.files = files
        self.lines = lines
        self._labels = self.keyed_table(
            "labels", ["mail_id"], ["line_no"], sort_by="mail_id"
        )

    @abstractmethod
    def apply(
        self, new_files_df: DataFrame, relabelled_ids_df: DataFrame, batch_id: int
    ) -> None:
        """Process a batch's new files and relabelled mail IDs. Called after labels are upserted."""

    def writer(self) -> DataStreamWriter:
        rejected_table = self.keyed_table("rejected_label_lines", ["line_no"], ["line"])

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed = parse_label_lines(
                batch_df.filter("line IS NOT NULL").select("line_no", "line")
            )
            run_concurrently(
                self.spark,
                [
                    lambda: rejected_table.upsert(
                        parsed.rejected.dropDuplicates(["line_no"]), batch_id
                    ),
                    lambda: self._labels.upsert(
                        latest_labels(parsed.records), batch_id
                    ),
                ],
            )
            new_files_df = batch_df.filter("file_name IS NOT NULL").select(
                *self.files.columns
            )
            self.apply(new_files_df, parsed.records.select("mail_id"), batch_id)

        lines_df = self.lines.select("line_no", "line")
        combined_df = self.files.unionByName(lines_df, allowMissingColumns=True)
        return combined_df.writeStream.foreachBatch(process_batch)

    def with_labels(self, files_df: DataFrame) -> DataFrame:
        """Add ``mail_id`` and its latest ``label`` and ``line_no`` to ``files_df``."""
        ids_df = files_df.select(mail_id(col("file_name")).alias("mail_id"))
        labels_df = latest_labels(
            filter_by_keys(self._labels.read_unmerged(), ids_df, ["line_no"])
        )
        return join_labels(
            files_df, labels_df, len(labels_df.columns) * measure(ids_df)
        )


class LabelUpsertJob(LabelledMailJob):
    """Maintains one row per mail file in ``training_set``, with the latest label for its ID."""

    def __init__(self, files: DataFrame, lines: DataFrame, output: str):
        super().__init__(files.select("file_name"), lines, output)
        self._rows = self.keyed_table(
            "training_set", ["file_name"], ["line_no"], sort_by="mail_id"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"training_set": self.writer()}

    def apply(
        self, new_files_df: DataFrame, relabelled_ids_df: DataFrame, batch_id: int
    ) -> None:
        files_df = new_files_df
        if self._rows.versions:
            affected_df = filter_by_keys(
                self._rows.read_unmerged(), relabelled_ids_df, ["file_name"]
            )
            files_df = files_df.union(affected_df.select("file_name"))
        labelled_df = self.with_labels(files_df).select(
            "file_name", "mail_id", "label", "line_no"
        )
        self._rows.upsert(labelled_df.distinct(), batch_id)

    def result(self) -> DataFrame:
        return self._rows.read()
