"""Consumers that write folder files, uploads and topic messages to a shared document store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, min_by, struct, when

from textkin import storage
from textkin.functions.formats import utc_date
from textkin.functions.versions import (
    timestamped_version,
    get_version_writer,
    written_at,
)
from textkin.jobs import dashboard
from textkin.jobs.store_run import publish_matches
from textkin.operators import messages, skew, uploads
from textkin.session import run_concurrently
from textkin.settings import MatchSettings
from textkin.sources.batch_log import BatchLog
from textkin.sources.folder import load_texts
from textkin.sources.pair_index import PairIndex
from textkin.sources.store import DocumentStore
from textkin.streaming.consumer import BatchConsumer


def all_writes(
    files: DataFrame, requests: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Union the writes from three streams or tables as ``filename, text, version, record``.

    ``deliveries`` has ``partition_no, record_offset, arrived_at, value``. ``record`` identifies a
    message by topic partition and offset. Files, items and messages with no document are dropped.
    """
    record_id = concat_ws("_", "partition_no", "record_offset").alias("msg_offset")
    version = timestamped_version(
        "message", "arrived_at", "partition_no", "record_offset"
    )
    messages_df = deliveries.select(
        record_id, col("arrived_at").alias("sent_at"), "value", version
    )
    write_dfs = [
        load_texts(files).select(
            "filename", "text", timestamped_version("folder", "modified_at")
        ),
        uploads.saved(uploads.validate_requests(requests)).select(
            "filename", "text", uploads.version()
        ),
        messages.accept_messages(
            messages.parse_messages(messages_df), "version"
        ).selectExpr("filename", "text", "version", "msg_offset AS record"),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), write_dfs
    )


class SharedStoreWriter(BatchConsumer):
    """Upserts an ``all_writes`` stream, keeping the latest write per filename from any source.

    Messages are deduplicated by first arrival. The ``records`` table tracks those already seen, so
    a redelivery is not mistaken for a newer write.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = DocumentStore(spark, f"{folder}/store")
        self.records = BatchLog(spark, f"{folder}/records", "record string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        messages_df = batch_df.filter("record IS NOT NULL")
        seen_records_df = self.records.read(self.records.live(before=batch_name))
        new_messages_df = (
            messages_df.join(
                skew.semi_join(seen_records_df, messages_df.select("record")),
                "record",
                "left_anti",
            )
            .groupBy("record")
            .agg(min_by(struct(*batch_df.columns), "version").alias("first"))
            .select("first.*")
        )
        run_concurrently(
            self.spark,
            lambda: self.save(
                batch_name, batch_df.filter("record IS NULL").union(new_messages_df)
            ),
            lambda: self.records.append(
                batch_name, messages_df.select("record").sortWithinPartitions("record")
            ),
        )
        self.store.tidy(self.compact_beyond)
        if batches_to_compact := self.records.worth_folding(self.compact_beyond):
            self.records.snapshot(
                self.records.read(batches_to_compact), batches_to_compact
            )

    def save(self, batch_name: str, writes_df: DataFrame) -> None:
        """Upsert a batch's writes into the store."""
        self.store.upsert(batch_name, writes_df)

    def result(self) -> DataFrame:
        """Return the current documents as ``filename, text, writer, written_at``.

        ``writer`` and ``written_at`` are null for documents that none of the sources wrote.
        """
        version = when(col("clock") == "time", col("version"))
        return self.store.current().select(
            "filename", "text", get_version_writer(version), written_at(version)
        )


class StoreDashboard(SharedStoreWriter):
    """A ``SharedStoreWriter`` that also refreshes ``pairs.csv``, ``report.txt`` and ``dashboard``.

    A refresh runs after each UTC date's writes and appends its summary metrics to the ``figures``
    table.
    """

    _SCHEMA = (
        "refresh_date date, total_docs long, total_pairs long, "
        "avg_similarity double, max_similarity double, connected_docs long"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MatchSettings = MatchSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.index = PairIndex(spark, f"{folder}/index", settings)
        self.figures = BatchLog(spark, f"{folder}/figures", self._SCHEMA)

    def save(self, batch_name: str, writes_df: DataFrame) -> None:
        dated_df = storage.stored(
            writes_df.withColumn("date", utc_date(written_at(col("version"))))
        )
        for (date,) in sorted(dated_df.select("date").distinct().collect()):
            if (daily_batch_name := f"{batch_name}-{date}") in self.figures.names():
                continue
            super().save(daily_batch_name, dated_df.filter(col("date") == date))
            # Several dashboard tables read the pairs, so materialize them to parse the CSV once.
            pairs_df = storage.materialize(
                publish_matches(self.store, self.index, self.folder)
            )
            summary_df = dashboard.refresh(
                pairs_df, self.store.current(), f"{self.folder}/dashboard"
            )
            metrics_df = summary_df.filter("scope = 'all'").drop("scope")
            self.figures.append(
                daily_batch_name, metrics_df.withColumn("refresh_date", lit(date))
            )
        self.index.tidy(self.compact_beyond)

    def result(self) -> DataFrame:
        """Return the metrics from the latest refresh for each ``refresh_date``."""
        return self.figures.latest("refresh_date").drop("batch_no")
