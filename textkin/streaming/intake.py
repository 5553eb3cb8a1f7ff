"""Consumers that record, store and monitor the document stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, element_at, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from textkin import storage
from textkin.operators import bursts, messages
from textkin.session import run_concurrently
from textkin.sources.batch_log import BatchLog
from textkin.sources.store import DocumentStore
from textkin.streaming.consumer import BatchConsumer, Consumer

_COUNTS_SCHEMA = (
    "messages long, malformed long, no_text long, blank long, accepted long, chars long"
)


class DocumentRecorder(Consumer):
    """Deduplicates messages and appends the parseable ones, as sent, to the ``documents`` table."""

    _SCHEMA = "msg_offset long, sent_at timestamp, doc_id string, text string"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = messages.parse_messages(
            messages.deduplicate_messages(stream_df)
        ).filter(col("status") == "ok")
        documents_df = valid_df.select("msg_offset", "sent_at", "doc_id", "text")
        return documents_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/documents"
        )

    def result(self) -> DataFrame:
        """Return the recorded messages as ``msg_offset, sent_at, doc_id, text``."""
        if not storage.exists(self.spark, f"{self.folder}/documents"):
            return storage.create_empty_table(self.spark, self._SCHEMA)
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/documents")


class CorpusUpdater(BatchConsumer):
    """Upserts messages into a store, keeping the text with the highest offset per document.

    A stream with unordered offsets must supply an ordered ``version`` array whose last element is
    the offset. The ``intake`` table holds each batch's message counts by outcome.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = DocumentStore(spark, f"{folder}/store")
        self.intake = BatchLog(spark, f"{folder}/intake", _COUNTS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if "version" not in stream_df.columns:
            stream_df = stream_df.withColumn("version", array("msg_offset"))
        return messages.parse_messages(stream_df).drop("value")

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.save(
                batch_name, messages.accept_messages(batch_df, "version")
            ),
            lambda: self.intake.append(
                batch_name, messages.count_outcomes(messages.outcomes(batch_df))
            ),
        )

    def save(self, batch_name: str, accepted_df: DataFrame) -> None:
        """Upsert a batch's accepted messages into the store."""
        self.store.upsert(batch_name, accepted_df, clock="offset")
        self.store.tidy(self.compact_beyond)

    def result(self) -> DataFrame:
        """Return ``filename, text, msg_offset``; the offset is null for text not from a message."""
        offset = when(col("clock") == "offset", element_at("version", -1))
        return self.store.current().select(
            "filename", "text", offset.alias("msg_offset")
        )


class IntakeMonitor(BatchConsumer):
    """Counts messages per hour by outcome. Late messages update their event-time hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = BatchLog(
            spark, f"{folder}/hours", f"hour_start timestamp, {_COUNTS_SCHEMA}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.count_hourly_outcomes(stream_df)

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        self.hours.append(batch_name, batch_df)
        if len(self.hours.live()) > self.compact_beyond:
            self.hours.snapshot(self.result())

    def result(self) -> DataFrame:
        """Return ``hour_start, messages, malformed, no_text, blank, accepted, chars`` per hour."""
        updates_df = self.hours.read()
        latest_counts = max_by(struct(*updates_df.columns[1:-1]), "batch_no").alias(
            "latest"
        )
        return (
            updates_df.groupBy("hour_start")
            .agg(latest_counts)
            .select("hour_start", "latest.*")
        )


class BurstMonitor(BatchConsumer):
    """Sessionizes accepted messages into bursts that would flush after two seconds of inactivity.

    A late message may merge two bursts of any age, so each batch stores its activity per time slot
    and the slots are merged into bursts on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.activity = BatchLog(spark, f"{folder}/activity", bursts.ACTIVITY_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        accepted_df = messages.accept_messages(messages.parse_messages(stream_df))
        return messages.deduplicate_messages(
            accepted_df.select("msg_offset", "sent_at", "doc_id")
        )

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        self.activity.append(batch_name, bursts.aggregate_slot_activity(batch_df))

    def result(self) -> DataFrame:
        """Return ``first_at, last_at, flush_at, messages, documents`` per burst."""
        return bursts.merge_bursts(self.activity.read())
