"""Incremental matching job that processes only the document store's changes since the last run."""

from pyspark.sql import DataFrame

from textkin.session import run_concurrently
from textkin.sources import pair_csv, report
from textkin.sources.pair_index import PairIndex
from textkin.sources.store import DocumentStore
from textkin.storage import checkpoint


def publish_matches(store: DocumentStore, index: PairIndex, output: str) -> DataFrame:
    """Update the index, overwrite ``pairs.csv`` and ``report.txt``, and return the pairs."""
    index.follow(store)
    pairs, counts = index.results()
    spark = pairs.sparkSession
    path = f"{output}/{pair_csv.PAIRS_FILE}"
    _, counts = run_concurrently(
        spark, lambda: pair_csv.write_pairs(pairs, path), lambda: checkpoint(counts)
    )
    written_pairs = pair_csv.read_pairs(spark, path)
    lines = report.build_report_lines(counts, written_pairs, index.settings.threshold)
    report.write_report(lines, f"{output}/{report.REPORT_FILE}")
    return written_pairs
