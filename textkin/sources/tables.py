"""Schemas and readers for a folder of Parquet tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from textkin import storage

SCHEMAS = {
    "corpus_docs": "filename string, text string",
    "raw_files": "path string, modified_at timestamp, content binary",
    "upload_requests": "request_id long, received_at timestamp, payload string",
    "doc_messages": "msg_offset long, sent_at timestamp, value binary",
    "saved_pairs": "doc1 string, doc2 string, similarity string",
    "snippets": "snippet_id long, text string",
    "pair_reviews": "review_id long, doc1 string, doc2 string, is_copy boolean",
    "topic_deliveries": (
        "partition_no long, record_offset long, arrived_at timestamp, value binary"
    ),
    "documents": "doc_id long, text string, source string",
}


def read_table(
    spark: SparkSession, folder: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema. With ``missing_ok``, a missing table is empty."""
    path = f"{folder}/{name}.parquet"
    if missing_ok and not storage.exists(spark, path):
        return storage.create_empty_table(spark, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a folder or any of its subfolders."""
    storage.make_folder(spark, folder)
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        folder, recursiveFileLookup=True
    )
