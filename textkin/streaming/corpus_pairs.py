"""Consumers that match incoming documents against the existing corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct, when

from textkin import storage
from textkin.jobs.store_run import publish_matches
from textkin.operators import banding, matching, messages, uploads
from textkin.operators.sets import SetIndex
from textkin.settings import MatchSettings
from textkin.sources.batch_log import BatchLog
from textkin.sources.folder import list_folder, load_texts, read_listed_files
from textkin.sources.pair_csv import PAIRS_FILE, read_pairs
from textkin.sources.pair_index import PairIndex
from textkin.sources.store import DocumentStore
from textkin.streaming.consumer import BatchConsumer
from textkin.streaming.intake import CorpusUpdater


class PairIndexUpdater(CorpusUpdater):
    """Upserts each batch of messages into the store and updates the store's pair index."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MatchSettings = MatchSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.index = PairIndex(spark, f"{folder}/index", settings)

    def save(self, batch_name: str, accepted_df: DataFrame) -> None:
        super().save(batch_name, accepted_df)
        self.index.follow(self.store)


class PairPublisher(PairIndexUpdater):
    """Overwrites ``pairs.csv`` and ``report.txt`` for the whole store after each batch."""

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        super().handle(batch_name, batch_df)
        publish_matches(self.store, self.index, self.folder)
        self.index.tidy(self.compact_beyond)

    def result(self) -> DataFrame:
        """Return the published ``doc1, doc2, similarity`` rows.

        If no batch has run yet, the pairs of the seed documents are published first.
        """
        if not storage.exists(self.spark, f"{self.folder}/{PAIRS_FILE}"):
            publish_matches(self.store, self.index, self.folder)
        return read_pairs(self.spark, f"{self.folder}/{PAIRS_FILE}")


class ChangeFeed(PairIndexUpdater):
    """Appends the matches that each batch adds, removes or rescores to the ``changes`` table."""

    _SCHEMA = (
        "batch_date date, doc1 string, doc2 string, change string, "
        "old_similarity double, new_similarity double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MatchSettings = MatchSettings(),
    ) -> None:
        super().__init__(spark, folder, settings)
        self.changes = BatchLog(spark, f"{folder}/changes", self._SCHEMA)

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        super().handle(batch_name, batch_df)
        batch_date = (
            lit(messages.get_latest_date(batch_df)).cast("date").alias("batch_date")
        )
        self.changes.append(
            batch_name, self.index.changes(batch_name).select(batch_date, "*")
        )
        self.index.tidy(self.compact_beyond)

    def result(self) -> DataFrame:
        """Return all changes, each with the UTC date of its batch's latest message."""
        return self.changes.read().drop("batch_no")


class DuplicateAlerter(BatchConsumer):
    """Appends to ``alerts`` whenever a message matches a stored document with a different name.

    ``corpus_index`` holds the stored documents' signatures, e.g. from ``PairIndex.index()``. They
    must have been computed with the same settings.
    """

    _SCHEMA = "msg_offset long, doc_id string, matched_file string, similarity double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        corpus_index: SetIndex,
        settings: MatchSettings = MatchSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.stored = corpus_index
        self.alerts = BatchLog(spark, f"{folder}/alerts", self._SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        accepted_df = messages.accept_messages(
            messages.parse_messages(messages.deduplicate_messages(stream_df))
        )
        return accepted_df.select(
            struct("msg_offset", "doc_id", "filename").alias("doc"), "text"
        )

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        signatures_df = banding.compute_signatures(batch_df, self.settings)
        batch_index = SetIndex(
            storage.checkpoint(banding.filter_matchable(signatures_df, self.settings))
        )
        candidate_index = SetIndex(
            storage.checkpoint(
                banding.prefilter_candidates(self.stored.rows, batch_index)
            )
        )
        if not batch_index.is_small:
            batch_index = SetIndex(
                storage.checkpoint(
                    banding.prefilter_candidates(batch_index.rows, candidate_index)
                )
            )
        matches_df = matching.find_matches_across(
            batch_index, candidate_index, self.settings.threshold
        )
        alerts_df = matches_df.filter(col("doc1.filename") != col("doc2")).select(
            "doc1.msg_offset",
            "doc1.doc_id",
            col("doc2").alias("matched_file"),
            "similarity",
        )
        self.alerts.append(batch_name, alerts_df)

    def result(self) -> DataFrame:
        """Return all alerts as ``msg_offset, doc_id, matched_file, similarity``."""
        return self.alerts.read().drop("batch_no")


class FolderMatcher(BatchConsumer):
    """Matches each incoming ``path, modified_at, content`` file against all files seen so far.

    Each batch's new matches are appended to the ``pairs`` table.
    """

    _SCHEMA = "doc1 string, doc2 string, similarity double, newer_doc string, newer_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MatchSettings = MatchSettings(),
    ) -> None:
        super().__init__(spark, folder)
        doc_key_type = "struct<filename: string, modified_at: timestamp>"
        self.index = PairIndex(spark, f"{folder}/index", settings, doc_key_type)
        self.pairs = BatchLog(spark, f"{folder}/pairs", self._SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return load_texts(stream_df).select(
            struct("filename", "modified_at").alias("doc"), "text"
        )

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        self.index.update(batch_name, batch_df)
        doc1_is_newer = col("doc1.modified_at") > col("doc2.modified_at")
        newer_doc = when(doc1_is_newer, col("doc1")).otherwise(col("doc2"))
        new_pairs_df = self.index.changes(batch_name).select(
            col("doc1.filename").alias("doc1"),
            col("doc2.filename").alias("doc2"),
            col("new_similarity").alias("similarity"),
            newer_doc["filename"].alias("newer_doc"),
            newer_doc["modified_at"].alias("newer_at"),
        )
        self.pairs.append(batch_name, new_pairs_df)
        self.index.tidy(self.compact_beyond)

    def result(self) -> DataFrame:
        """Return all matches as ``doc1, doc2, similarity, newer_doc, newer_at``.

        If the modification times are equal, ``newer_doc`` is ``doc2``.
        """
        return self.pairs.read().drop("batch_no")


class FolderWatcher(FolderMatcher):
    """A ``FolderMatcher`` that polls a folder for new files on each trigger of ``ticks``.

    Spark's file source skips empty files and names that start with ``_`` or ``.``. This consumer
    instead lists the folder as the batch job does and reads files whose names are not yet indexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        watched_folder: str,
        folder: str,
        settings: MatchSettings = MatchSettings(),
    ) -> None:
        super().__init__(spark, folder, settings)
        self.watched = watched_folder

    def ticks(self) -> DataFrame:
        """Return the rate stream to pass to ``start``. It emits one row per trigger."""
        reader = self.spark.readStream.format("rate-micro-batch")
        return reader.load(rowsPerBatch=1, numPartitions=1)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        signatures = self.index.signatures
        indexed_paths_df = signatures.read(
            signatures.live(before=batch_name)
        ).selectExpr("doc.filename AS path")
        listing_df = list_folder(self.spark, self.watched)
        new_files_df = storage.checkpoint(
            listing_df.join(indexed_paths_df, "path", "left_anti")
        )
        if batch_name in signatures.names() or not new_files_df.isEmpty():
            super().handle(
                batch_name,
                super().prepare(read_listed_files(new_files_df, self.watched)),
            )


class UploadMatcher(BatchConsumer):
    """Processes upload requests end to end, from validation to matching.

    Rejected items go to the ``refused`` table and one JSON message per saved item to ``published``.
    Those messages are read back and upserted into the store, which in turn feeds the pair index.
    ``pairs.csv`` and ``report.txt`` are refreshed after each batch.
    """

    _REFUSED = (
        "request_id long, item_no int, received_at timestamp, upload_mode string, "
        "status string, reason string, given_name string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MatchSettings = MatchSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.refused = BatchLog(spark, f"{folder}/refused", self._REFUSED)
        self.published = BatchLog(
            spark, f"{folder}/published", "version array<long>, value string"
        )
        self.store = DocumentStore(spark, f"{folder}/store")
        self.index = PairIndex(spark, f"{folder}/index", settings)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return uploads.validate_requests(stream_df)

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        self.refused.append(batch_name, uploads.refused(batch_df))
        messages_df = uploads.build_messages(batch_df).select(
            uploads.version(), "value"
        )
        body = from_json("value", "filename string, text string").alias("body")
        parsed_df = self.published.append(batch_name, messages_df).select(
            "version", body
        )
        self.store.upsert(batch_name, parsed_df.select("version", "body.*"))
        publish_matches(self.store, self.index, self.folder)
        self.store.tidy(self.compact_beyond)
        self.index.tidy(self.compact_beyond)

    def result(self) -> DataFrame:
        """Return the published ``doc1, doc2, similarity`` rows."""
        return read_pairs(self.spark, f"{self.folder}/{PAIRS_FILE}")
