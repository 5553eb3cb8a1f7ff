"""Run the streaming consumers by replaying recorded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from textkin.plans import inputs
from textkin.sources.tables import read_table
from textkin.sources.topics import open_topic
from textkin.storage import create_temp_folder
from textkin.streaming import batch_pairs, corpus_pairs, intake, shared_store
from textkin.streaming.consumer import Consumer
from textkin.streaming.replay import (
    batch_by_day,
    batch_evenly,
    defer_duplicates,
    replay,
    replay_live,
    replay_tables,
)


def _create_workspace(spark: SparkSession) -> str:
    return create_temp_folder(spark, "consumer")


def _replay_log(folder: str, consumer: Consumer) -> DataFrame:
    """Replay the recorded messages in three batches by offset, restarting after each.

    Redeliveries are deferred to the batch after the original, so they arrive after a restart.
    """
    records = read_table(consumer.spark, folder, "doc_messages")
    batch_key = batch_evenly(records, col("msg_offset"), portions=3)
    return replay(records, defer_duplicates(batch_key, "msg_offset", last=2), consumer)


def _replay_days(folder: str, consumer: Consumer) -> DataFrame:
    """Replay the recorded messages in one batch per UTC date, restarting after each."""
    return replay(
        read_table(consumer.spark, folder, "doc_messages"),
        batch_by_day("sent_at"),
        consumer,
    )


def _replay_writers(folder: str, consumer: shared_store.SharedStoreWriter) -> DataFrame:
    """Seed the store with the corpus, then replay files, uploads and deliveries by UTC date."""
    consumer.store.seed(inputs.corpus(consumer.spark, folder))
    timestamp_cols = {
        "raw_files": "modified_at",
        "upload_requests": "received_at",
        "topic_deliveries": "arrived_at",
    }
    tables = [
        (read_table(consumer.spark, folder, name), batch_by_day(column))
        for name, column in timestamp_cols.items()
    ]
    return replay_tables(tables, shared_store.all_writes, consumer)


def stream_documents_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Record each valid message exactly once across restarts."""
    return _replay_log(folder, intake.DocumentRecorder(spark, _create_workspace(spark)))


def stream_hourly_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Count received, invalid, blank and accepted messages per hour."""
    return _replay_log(folder, intake.IntakeMonitor(spark, _create_workspace(spark)))


def stream_flush_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize messages into bursts that would be flushed after two seconds of inactivity."""
    return _replay_log(folder, intake.BurstMonitor(spark, _create_workspace(spark)))


def stream_ingest_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed messages into the store and return the latest text of each document."""
    consumer = intake.CorpusUpdater(spark, _create_workspace(spark))
    consumer.store.seed(inputs.corpus(spark, folder))
    return _replay_log(folder, consumer)


def stream_corpus_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish near-duplicate pairs for the whole store, updating them as messages arrive."""
    consumer = corpus_pairs.PairPublisher(spark, _create_workspace(spark))
    consumer.store.seed(inputs.corpus(spark, folder))
    return _replay_log(folder, consumer)


def stream_pair_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily change feed of added, removed and rescored matches."""
    consumer = corpus_pairs.ChangeFeed(spark, _create_workspace(spark))
    consumer.store.seed(inputs.corpus(spark, folder))
    return _replay_days(folder, consumer)


def stream_duplicate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each match between a message and a differently named corpus document."""
    corpus_index = inputs.build_corpus_index(spark, folder)
    return _replay_log(
        folder,
        corpus_pairs.DuplicateAlerter(spark, _create_workspace(spark), corpus_index),
    )


def stream_microbatch_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find document pairs with similar word sets within each daily micro-batch."""
    return _replay_days(
        folder, batch_pairs.BatchMatcher(spark, _create_workspace(spark))
    )


def stream_latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final published results: the pairs from the latest day with any matches."""
    return _replay_days(
        folder, batch_pairs.LatestResultsPublisher(spark, _create_workspace(spark))
    )


def stream_live_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Consume a live topic with a two-second trigger and return all published pairs.

    The consumer subscribes to a file-based topic at the latest offset, and the recorded messages
    are then published to it one day at a time. Offsets are assigned by the topic. To use a broker,
    start the same consumer on ``KafkaTopic(servers).follow(spark)``.
    """
    records = read_table(spark, folder, "doc_messages")
    consumer = batch_pairs.LatestResultsPublisher(spark, _create_workspace(spark))
    topic = open_topic(create_temp_folder(spark, "topic"), "latest", consumer.folder)
    replay_live(records, batch_by_day("sent_at"), topic, consumer, every="2 seconds")
    return consumer.pairs.read().drop("batch_date")


def stream_shared_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert files, uploads and topic messages into one store, tracking writer and write time."""
    return _replay_writers(
        folder, shared_store.SharedStoreWriter(spark, _create_workspace(spark))
    )


def store_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shared store's document and near-duplicate metrics after each day with writes."""
    return _replay_writers(
        folder, shared_store.StoreDashboard(spark, _create_workspace(spark))
    )


def stream_folder_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicates among incoming files and identify the newer file in each pair."""
    files = read_table(spark, folder, "raw_files")
    batch_key = batch_evenly(files, unix_micros("modified_at"))
    return replay(
        files, batch_key, corpus_pairs.FolderMatcher(spark, _create_workspace(spark))
    )


def stream_uploads_to_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicates in a store built only from streamed upload requests."""
    requests = read_table(spark, folder, "upload_requests")
    batch_key = batch_evenly(requests, col("request_id"))
    return replay(
        requests, batch_key, corpus_pairs.UploadMatcher(spark, _create_workspace(spark))
    )
