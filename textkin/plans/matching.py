"""Near-duplicate searches and the metrics, rankings and clusters derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from textkin.operators import (
    banding,
    buckets,
    clusters,
    exact,
    matching,
    overlap,
    uploads,
    word_sets,
)
from textkin.operators.sets import as_documents
from textkin.plans import inputs
from textkin.settings import MatchSettings
from textkin.sources import report
from textkin.sources.tables import read_table
from textkin.storage import checkpoint, create_temp_folder

THRESHOLD = MatchSettings().threshold

UNICODE_SETTINGS = MatchSettings(alphabet="unicode", match_empty=False)

# Fast hashes are cheap, so use more of them to raise recall at similarity 0.5 from 27% to 72%.
FAST_HASH_SETTINGS = MatchSettings(hash_family="fast", num_hashes=80, bands=20, rows=4)


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate pairs in the corpus, with their exact similarity."""
    return matching.near_duplicates(inputs.read_corpus_documents(spark, folder))


def table_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate pairs in a table of long documents with numeric IDs."""
    return matching.near_duplicates(
        as_documents(read_table(spark, folder, "documents"), "doc_id")
    )


def unicode_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicates in any script, preserving accents. Texts without letters never match."""
    return matching.near_duplicates(
        inputs.read_corpus_documents(spark, folder), UNICODE_SETTINGS
    )


def fast_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicates with the fast hash family. Recall is higher, but the pairs differ."""
    return matching.near_duplicates(
        inputs.read_corpus_documents(spark, folder), FAST_HASH_SETTINGS
    )


def exact_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find all corpus pairs at or above the similarity threshold, with no false negatives."""
    return exact.exact_pairs(inputs.read_corpus_documents(spark, folder))


def lsh_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """List each LSH bucket with its size and sorted members."""
    return buckets.bucket_listing(inputs.build_corpus_index(spark, folder))


def lsh_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pairs that share an LSH bucket and count their shared bands."""
    return matching.find_candidate_pairs(
        inputs.build_corpus_search_index(spark, folder)
    )


def score_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact similarity of every LSH candidate pair, including false positives."""
    return matching.score_candidates(inputs.build_corpus_search_index(spark, folder))


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count a run's documents, buckets, candidates and matches without materializing the pairs."""
    index = inputs.build_corpus_search_index(spark, folder)
    return matching.compute_run_counts(
        index, matching.score_candidate_links(index), THRESHOLD
    )


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a run's text report and read it back as one row per line."""
    index = inputs.build_corpus_search_index(spark, folder)
    links = checkpoint(matching.score_candidate_links(index))
    matches = links.filter(col("similarity") >= THRESHOLD)
    top_pairs = matching.get_top_pairs(matches, index, report.MAX_REPORT_PAIRS)
    lines = report.build_report_lines(
        matching.compute_run_counts(index, links, THRESHOLD), top_pairs, THRESHOLD
    )
    path = create_temp_folder(spark, "report")
    report.write_report(lines, path)
    return report.read_report(spark, path)


def nearest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar near-duplicates of each document."""
    index = inputs.build_corpus_search_index(spark, folder)
    return inputs.rename_doc_to_filename(
        matching.find_nearest_neighbours(index, THRESHOLD)
    )


def identical_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical shingle sets (similarity 1.0)."""
    return inputs.rename_doc_to_filename(
        clusters.exact_duplicate_groups(inputs.read_corpus_documents(spark, folder))
    )


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph."""
    index = inputs.build_corpus_index(spark, folder)
    return inputs.rename_doc_to_filename(clusters.duplicate_clusters(index, THRESHOLD))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate near-duplicates by source pair, treating a null source as an empty string."""
    documents = read_table(spark, folder, "documents").filter(col("text").isNotNull())
    normalized_docs = documents.withColumnRenamed("doc_id", "doc").fillna(
        {"source": ""}
    )
    return overlap.compute_source_overlap(normalized_docs)


def screen_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of corpus matches and the best match for each saved upload."""
    saved_uploads = uploads.saved(inputs.read_upload_items(spark, folder))
    query_docs = saved_uploads.select(
        struct("request_id", "item_no").alias("doc"), "text"
    )
    index = inputs.build_corpus_index(spark, folder)
    match_summary = matching.screen_documents(
        banding.build_index(query_docs), index, THRESHOLD
    )
    return match_summary.select("doc.*", "matches", "best_match", "best_similarity")


def token_set_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find corpus pairs with a word-set Jaccard similarity above 0.2, ignoring word order."""
    return word_sets.find_similar_pairs(inputs.read_corpus_documents(spark, folder))


def token_set_distance_join(spark: SparkSession, folder: str) -> DataFrame:
    """Self-join the snippets on a word-set distance below 0.6."""
    pairs = word_sets.distance_self_join(inputs.read_snippet_documents(spark, folder))
    return pairs.toDF("id1", "id2", "distance")


def token_set_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the snippets to the corpus on a word-set distance below 0.6."""
    snippets = inputs.read_snippet_documents(spark, folder)
    pairs = word_sets.distance_join(
        snippets, inputs.read_corpus_documents(spark, folder)
    )
    return pairs.toDF("snippet_id", "filename", "distance")
