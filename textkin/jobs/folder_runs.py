"""Batch jobs that find near-duplicate files and similar lines in a folder of text files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textkin.jobs import evaluation
from textkin.operators import matching, word_sets
from textkin.operators.ordering import slice_rows
from textkin.operators.results import sort_pairs
from textkin.operators.sets import as_documents, expand_links
from textkin.settings import MatchSettings, WordSetSettings
from textkin.sources import folder, pair_csv, report
from textkin.storage import checkpoint, stored

log = logging.getLogger(__name__)

LINE_PAIRS_FILE = "line_pairs.csv"


def find_near_duplicates(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    settings: MatchSettings = MatchSettings(),
    limit: int | None = None,
    evaluate: bool = False,
) -> DataFrame:
    """Match whole files, overwrite ``pairs.csv`` and ``report.txt``, and return the written pairs.

    Args:
        spark: The Spark session.
        source: A folder path, or a DataFrame of files with ``path, modified_at, content`` columns.
        output: The output folder.
        settings: The matching configuration.
        limit: The maximum number of files to process, in filename order.
        evaluate: Also write an ``evaluation``. Failures are logged and do not affect the results.
    """
    files = (
        folder.read_folder(spark, source, limit) if isinstance(source, str) else source
    )
    documents = as_documents(folder.load_texts(files, limit), "filename")
    index = matching.build_search_index(documents, settings)
    links = checkpoint(matching.score_candidate_links(index))

    matches = links.filter(col("similarity") >= settings.threshold)
    path = f"{output}/{pair_csv.PAIRS_FILE}"
    pair_csv.write_pairs(expand_links(matches, index, "similarity"), path)
    pairs = pair_csv.read_pairs(spark, path)
    counts = matching.compute_run_counts(index, links, settings.threshold)
    lines = report.build_report_lines(counts, pairs, settings.threshold)
    report.write_report(lines, f"{output}/{report.REPORT_FILE}")

    if evaluate:
        try:
            evaluation.evaluate(documents, f"{output}/evaluation", settings)
        except Exception:
            log.exception(
                "the evaluation failed; the results in %s are complete", output
            )
    return pairs


def find_similar_lines(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    settings: WordSetSettings = WordSetSettings(),
    limit: int | None = None,
) -> DataFrame:
    """Match the lines of different files by their word sets and overwrite ``line_pairs.csv``.

    The file lists the best pairs first, and two files appear once per pair of similar lines.
    ``settings`` holds the seed, and ``limit`` takes only the first lines by file name and number.
    Returns ``doc1, line1, doc2, line2, similarity``.
    """
    files = folder.read_folder(spark, source) if isinstance(source, str) else source
    lines = folder.load_lines(files)
    if limit is not None:
        lines = slice_rows(lines, ["path", "line_no"], 1, limit)
    pairs = word_sets.find_similar_parts(
        lines.withColumnRenamed("line", "text"), "line_no", settings
    )
    pairs = stored(
        pairs.withColumnsRenamed({"position1": "line1", "position2": "line2"})
    )
    pair_csv.write_pairs(sort_pairs(pairs), f"{output}/{LINE_PAIRS_FILE}")
    return pairs
