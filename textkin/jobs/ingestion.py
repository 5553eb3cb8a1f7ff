"""Document ingestion jobs for uploads, recorded messages, folders and generated texts.

Every job can be safely rerun after an interruption; data it already stored is left unchanged.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, to_json, when

from textkin.functions.names import TXT_EXTENSION
from textkin.operators import messages, skew, uploads
from textkin.sources import folder
from textkin.sources.generator import generate_documents
from textkin.sources.pair_index import PairIndex
from textkin.sources.store import DocumentStore
from textkin.sources.topics import Topic, try_publish
from textkin.storage import write_table


class PublishResult(NamedTuple):
    """The messages submitted for publishing, and the error if publishing failed."""

    messages: DataFrame
    error: str | None


def _generate_batch_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def ingest_uploads(requests: DataFrame, output: str) -> DataFrame:
    """Validate upload requests, write the ``uploads`` table and return its rows.

    The table is partitioned by status (saved, skipped, rejected); the last two include a reason.
    """
    items = uploads.validate_requests(
        skew.repartition_if_needed(requests, "request_id")
    )
    return write_table(items, f"{output}/uploads", partition_by="status")


def publish_uploads(items: DataFrame, topic: Topic) -> PublishResult:
    """Publish saved items, oldest first. A failure is reported and does not roll back any saves."""
    upload_messages = uploads.build_messages(items)
    return PublishResult(
        upload_messages, try_publish(topic, upload_messages.orderBy(uploads.version()))
    )


def store_uploads(items: DataFrame, store: DocumentStore) -> DataFrame:
    """Upsert the saved items into the store, keeping the latest upload per filename.

    Returns the store as ``filename, text, uploads, outcome``, where ``uploads`` counts the saved
    items with that filename and ``outcome`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    saved_items = uploads.saved(items)
    existing = store.named(saved_items, "text")
    written = store.upsert(
        _generate_batch_name("uploads"), saved_items.select("*", uploads.version())
    )
    store.tidy()
    outcome = when(col("stored").isNull(), "inserted").when(
        ~col("text").eqNullSafe(col("stored.text")), "updated"
    )
    outcomes = written.join(existing, "filename", "left").select(
        "filename", outcome.alias("outcome")
    )
    upload_counts = saved_items.groupBy("filename").agg(F.count("*").alias("uploads"))
    return (
        store.current()
        .select("filename", "text")
        .join(upload_counts.join(outcomes, "filename", "left"), "filename", "left")
        .fillna({"uploads": 0, "outcome": "unchanged"})
    )


def decode_messages(records: DataFrame, output: str) -> DataFrame:
    """Parse a recorded stream into the ``messages`` table and return its rows.

    The table is partitioned by status, and records that are not ``ok`` keep their ``raw`` bytes.
    """
    parsed = messages.parse_messages(
        messages.deduplicate_messages(skew.repartition_if_needed(records, "msg_offset"))
    )
    raw = when(col("status") != "ok", col("value"))
    decoded = parsed.withColumn("raw", raw).drop("value")
    return write_table(decoded, f"{output}/messages", partition_by="status")


def import_folder(files: DataFrame, store: DocumentStore) -> DataFrame:
    """Import a folder's text files into the store, overwriting documents with the same filename.

    Returns the store as ``filename, text, outcome``: ``inserted``, ``updated`` or ``unchanged`` for
    the folder's files, and ``kept`` for all other documents.
    """
    texts = folder.load_texts(files)
    existing = store.named(texts, "batch_no").withColumnRenamed("stored", "known")
    written = store.replace(_generate_batch_name("import"), texts)
    store.tidy()
    outcome = when(col("known").isNull(), "inserted").when(col("written"), "updated")
    outcomes = (
        texts.select("filename")
        .join(existing, "filename", "left")
        .join(
            written.select("filename", lit(True).alias("written")), "filename", "left"
        )
        .select("filename", outcome.otherwise("unchanged").alias("outcome"))
    )
    merged = (
        store.current().select("filename", "text").join(outcomes, "filename", "left")
    )
    return merged.fillna({"outcome": "kept"})


def refresh_pairs(
    files: DataFrame, store: DocumentStore, index: PairIndex
) -> DataFrame:
    """Import a folder, index only new or updated documents, and return the changed matches."""
    batch_name = _generate_batch_name("import")
    store.replace(batch_name, folder.load_texts(files))
    index.follow(store)
    return index.changes(batch_name)


def generate(
    spark: SparkSession,
    count: int,
    seed: int,
    store: DocumentStore,
    topic: Topic | None = None,
) -> DataFrame:
    """Generate, store and return ``count`` templated documents; publish to ``topic`` if given."""
    documents = generate_documents(spark, count, seed)
    with_filenames = documents.withColumn(
        "filename", concat("doc_id", lit(TXT_EXTENSION))
    )
    store.replace(_generate_batch_name("generated"), with_filenames)
    if topic is not None:
        topic.publish(
            documents.select(to_json(struct("doc_id", "text")).alias("value"))
        )
    return documents
