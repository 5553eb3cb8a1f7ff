"""Load the tables in a folder with the schemas that the operators expect."""

from pyspark.sql import DataFrame, SparkSession

from textkin.operators import banding, matching, messages, skew, uploads
from textkin.operators.sets import SetIndex, as_documents
from textkin.sources.pair_csv import parse_pair_cells
from textkin.sources.store import DocumentStore
from textkin.sources.tables import read_table
from textkin.storage import create_temp_folder


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``filename, text`` for all corpus documents, including unreadable ones."""
    return read_table(spark, folder, "corpus_docs")


def read_corpus_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc, text`` for the readable corpus documents."""
    return as_documents(corpus(spark, folder), "filename")


def build_corpus_index(spark: SparkSession, folder: str) -> SetIndex:
    """Build a MinHash index of the corpus with the default settings."""
    return banding.build_index(read_corpus_documents(spark, folder))


def build_corpus_search_index(spark: SparkSession, folder: str) -> SetIndex:
    """Build an index for a corpus self-join, with equivalent documents collapsed."""
    return matching.build_search_index(read_corpus_documents(spark, folder))


def create_corpus_store(spark: SparkSession, folder: str) -> DocumentStore:
    """Create a temporary document store seeded with the corpus."""
    return DocumentStore(spark, create_temp_folder(spark, "store")).seed(
        corpus(spark, folder)
    )


def read_snippet_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc, text`` for snippets with non-null text."""
    return as_documents(read_table(spark, folder, "snippets"), "snippet_id")


def saved_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc1, doc2, similarity`` from the results of previous runs."""
    return parse_pair_cells(read_table(spark, folder, "saved_pairs"))


def read_upload_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read all upload requests and return their validated items."""
    return uploads.validate_requests(
        skew.repartition_if_needed(
            read_table(spark, folder, "upload_requests"), "request_id"
        )
    )


def read_accepted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and parse the recorded messages, and return the accepted ones."""
    records = skew.repartition_if_needed(
        read_table(spark, folder, "doc_messages"), "msg_offset"
    )
    return messages.accept_messages(
        messages.parse_messages(messages.deduplicate_messages(records))
    )


def rename_doc_to_filename(df: DataFrame) -> DataFrame:
    """Rename an operator's ``doc`` column to ``filename`` to match the corpus schema."""
    return df.withColumnRenamed("doc", "filename")
