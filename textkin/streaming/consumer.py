"""Consumer base classes that manage query startup and the checkpoint and output folder."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from textkin import storage

# Late messages are never dropped, so state grows without bound. Unless the session overrides
# these defaults, state is kept on disk in RocksDB and each batch checkpoints only its changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@contextmanager
def _query_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Configure the session for a query started in this block and restore it on exit."""
    with _query_start_lock:
        query_conf = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            query_conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        previous_conf = {key: spark.conf.get(key, None) for key in query_conf}
        try:
            for key, value in query_conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class Consumer(ABC):
    """A streaming job that resumes from its checkpoint when restarted on the same folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        A ``trigger_interval`` such as ``"2 seconds"`` sets a processing-time trigger. Without
        one, the query processes all available data and stops.

        ``state_partitions`` defaults to the session's shuffle partitions. Each partition costs a
        commit per batch, and Spark fixes the count permanently on the first run.
        """
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _query_settings(self.spark, state_partitions):
            return writer.trigger(**trigger).start()


class BatchConsumer(Consumer):
    """A consumer that processes each micro-batch as a static DataFrame.

    The prepared batch is first staged in the shared folder. This reads the source only once and
    advances state even when ``handle`` skips an already processed batch. It also gives ``handle``
    accurate size statistics and adaptive query execution, which Spark disables in stateful queries.
    """

    output_mode = "append"

    # Number of batches a current-state table may accumulate before they are compacted into one.
    compact_beyond = 100

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones."""

    @abstractmethod
    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        """Process a prepared batch. A restart may replay a batch with the same name and rows."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Include the query ID so new batches are not skipped as replays if the checkpoint is lost.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with storage.scratch_scope(self.spark):
            staging_dir = storage.create_temp_folder(self.spark, "batch")
            batch_df.write.parquet(staging_dir, mode="append", **storage.FOR_TEXTS)
            self.handle(
                f"{query_id}-{batch_id}",
                self.spark.read.schema(batch_df.schema).parquet(staging_dir),
            )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._on_batch)
