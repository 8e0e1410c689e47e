"""Output, checkpoint and query lifecycle handling shared by all streaming jobs.

A micro-batch replayed after a restart has the same batch ID and rows as before. Each table version
is numbered by its batch ID and committed at most once, which gives exactly-once output.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hingeworks.storage.tables import KeyedTable, VersionedTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base job that stores tables and checkpoints under ``output``. Reuse the path to resume."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, state_partitions: int | None = None, **trigger_options
    ) -> list[StreamingQuery]:
        """Start the queries with ``DataStreamWriter.trigger`` options such as ``processingTime``.

        Each state partition adds a task and files to every batch, and the partition count is fixed
        on the first start. ``state_partitions`` defaults to the session's shuffle partition count.
        State is stored in RocksDB unless the session configures another state store provider.
        """
        conf = self.spark.conf
        writers = self.writers()
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        added_conf = {
            key: value
            for key, value in _ROCKSDB_STATE_CONFIG.items()
            if not conf.get(key, None)
        }
        for key, value in {
            **added_conf,
            _SHUFFLE_PARTITIONS: state_partitions or original_partitions,
        }.items():
            conf.set(key, value)
        try:
            return [
                writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger_options)
                .start()
                for name, writer in writers.items()
            ]
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)
            for key in added_conf:
                conf.unset(key)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the queries and return ``result()``."""
        queries = self.start(state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/{name}")

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        order: Sequence[str],
        sort_by: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", key, order, sort_by)


def upsert_changes(aggregate_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts an aggregate's changed groups into a table ordered by ``batch``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn("batch", lit(batch_id).cast("bigint"))
        if not table.upsert(updates_df, batch_id):
            # Force evaluation of an already committed batch, or the aggregation state won't advance.
            batch_df.write.format("noop").mode("append").save()

    return aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
