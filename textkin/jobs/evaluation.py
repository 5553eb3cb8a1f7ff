"""Benchmark brute-force against LSH search on one corpus: pair counts, runtime and histograms."""

from time import perf_counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textkin.operators import banding, corpus_stats, exact, matching
from textkin.operators.documents import limit_by_name
from textkin.operators.lookalikes import merge_lookalikes
from textkin.operators.sets import total_pairs
from textkin.session import run_concurrently
from textkin.settings import MatchSettings
from textkin.storage import create_empty_table, write_table

SUMMARY_SCHEMA = "documents long, all_pairs long, candidates long, brute_seconds double, lsh_seconds double"


def evaluate(
    documents: DataFrame,
    output: str,
    settings: MatchSettings = MatchSettings(),
    limit: int | None = None,
) -> DataFrame:
    """Evaluate ``doc, text`` documents, or the first ``limit`` by name, and return the summary.

    Writes the tables ``summary``, ``score_histogram``, ``bucket_size_histogram`` and
    ``token_count_histogram``. With fewer than two documents there is nothing to compare, so
    nothing is written and the summary is empty.
    """
    spark = documents.sparkSession
    documents = limit_by_name(documents, "doc", limit)
    num_docs = documents.count()
    if num_docs < 2:
        return create_empty_table(spark, SUMMARY_SCHEMA)

    start_time = perf_counter()
    score_histogram = corpus_stats.all_pairs_histogram(
        exact.unsigned_index(documents, settings)
    )
    write_table(score_histogram, f"{output}/score_histogram")
    brute_seconds = perf_counter() - start_time

    start_time = perf_counter()
    index = banding.build_index(documents, settings)
    links = matching.score_candidate_links(merge_lookalikes(index))
    # The similarity predicate forces Spark to compute every score, which is the work being timed.
    num_candidates = links.agg(total_pairs(col("similarity") >= 0)).first()[0]
    lsh_seconds = perf_counter() - start_time

    def write_bucket_sizes() -> None:
        write_table(
            corpus_stats.bucket_size_histogram(index), f"{output}/bucket_size_histogram"
        )

    def write_token_counts() -> None:
        token_histogram = corpus_stats.token_count_histogram(
            documents, settings=settings
        )
        write_table(token_histogram, f"{output}/token_count_histogram")

    run_concurrently(spark, write_bucket_sizes, write_token_counts)
    metrics = (
        num_docs,
        num_docs * (num_docs - 1) // 2,
        num_candidates,
        brute_seconds,
        lsh_seconds,
    )
    return write_table(
        spark.createDataFrame([metrics], SUMMARY_SCHEMA), f"{output}/summary"
    )
