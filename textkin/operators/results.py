"""Metrics, rankings and filters over a table of ``doc1, doc2, similarity`` results.

Saved results are not deduplicated or validated: duplicate, reversed and self pairs each count as
a row, and a score may be null or fall outside 0..1.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from textkin.functions.formats import four_decimals
from textkin.functions.similarity import SLIDER_STEPS, slider_step
from textkin.operators import skew
from textkin.operators.documents import profile_documents, filter_readable
from textkin.operators.ordering import SortOrder, paginate, rank_top_rows
from textkin.settings import require_positive
from textkin.storage import checkpoint

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def score_order(descending: bool = True) -> SortOrder:
    """Return the sort order for pairs: score with nulls last, then both document names."""
    by_score = desc_nulls_last if descending else asc_nulls_last
    return [by_score("similarity"), "doc1", "doc2"]


def sort_pairs(pairs: DataFrame, descending: bool = True) -> DataFrame:
    """Sort pairs by score."""
    return pairs.orderBy(*score_order(descending))


def filter_by_score(
    pairs: DataFrame, min_score: float, max_score: float = float("inf")
) -> DataFrame:
    """Return the pairs whose score is within the inclusive range."""
    return pairs.filter(col("similarity").between(min_score, max_score))


def filter_by_keyword(pairs: DataFrame, keyword: str) -> DataFrame:
    """Return the pairs where either document name matches a case-insensitive regex.

    A blank keyword keeps all pairs.
    """
    pattern = keyword.strip().lower()
    if not pattern:
        return pairs
    # With these flags, character classes cover all of Unicode and only LF ends a line.
    pattern = f"(?dU){pattern}"
    left_name, right_name = (
        lower(col(name).cast("string")) for name in ("doc1", "doc2")
    )
    return pairs.filter(left_name.rlike(pattern) | right_name.rlike(pattern))


def with_report_lines(pairs: DataFrame, separator: str = " : ") -> DataFrame:
    """Add a ``line`` column for text reports, formatted as ``a <-> b : 0.5556``."""
    names = concat_ws(" <-> ", "doc1", "doc2")
    score = four_decimals(col("similarity"))
    return pairs.withColumn("line", concat(names, lit(separator), score))


def explore_pairs(
    pairs: DataFrame,
    min_score: float = 0.0,
    max_score: float = 1.0,
    keyword: str = "",
    descending: bool = True,
    page: int = 1,
    page_size: int = 10,
) -> DataFrame:
    """Return one page of pairs, filtered by score range and keyword."""
    filtered_pairs = filter_by_keyword(
        filter_by_score(pairs, min_score, max_score), keyword
    )
    return paginate(filtered_pairs, score_order(descending), page, page_size)


def top_pairs(pairs: DataFrame, count: int = 20) -> DataFrame:
    """Return the highest-scoring pairs, each with a chart ``label``."""
    require_positive(count=count)
    label = concat_ws(" \N{LEFT RIGHT ARROW} ", "doc1", "doc2")
    return sort_pairs(pairs).limit(count).withColumn("label", label)


def rank_pairs(pairs: DataFrame, count: int = 80) -> DataFrame:
    """Return the highest-scoring pairs with a zero-based ``pair_index``."""
    return rank_top_rows(pairs, score_order(), count, "pair_index", start=0)


def build_network_edges(pairs: DataFrame, count: int = 140) -> DataFrame:
    """Build ``node1 <= node2, weight`` from the top pairs; duplicates keep the lowest score."""
    require_positive(count=count)
    top_scoring = sort_pairs(pairs.filter(col("similarity").isNotNull())).limit(count)
    return top_scoring.groupBy(
        least("doc1", "doc2").alias("node1"), greatest("doc1", "doc2").alias("node2")
    ).agg(F.min("similarity").alias("weight"))


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return ``node, degree`` for each node. A self-loop counts twice."""
    endpoints = edges.select(explode(array("node1", "node2")).alias("node"))
    return endpoints.groupBy("node").agg(F.count("*").alias("degree"))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("doc1", "doc2").alias("doc1"), greatest("doc1", "doc2").alias("doc2")
    )


def _explode_doc_names() -> Column:
    return explode(array("doc1", "doc2")).alias("doc")


def count_partners_per_document(pairs: DataFrame) -> DataFrame:
    """Return ``doc, partners``: how many distinct other documents each document is paired with."""
    return (
        _canonicalize_pairs(pairs)
        .distinct()
        .select(_explode_doc_names(), (col("doc1") != col("doc2")).alias("is_other"))
        .groupBy("doc")
        .agg(count_if("is_other").alias("partners"))
    )


def _best_score_per_document(pairs: DataFrame) -> DataFrame:
    doc_scores = pairs.select(_explode_doc_names(), "similarity")
    return doc_scores.groupBy("doc").agg(F.max("similarity").alias("similarity"))


def _pair_and_document_scores(pairs: DataFrame) -> DataFrame:
    """Return ``is_pair, similarity`` for each pair's score and each document's maximum score.

    A document is connected at a threshold exactly when its maximum score meets it, so any number
    of thresholds can be evaluated with one shuffle of the document names.
    """
    doc_scores = _best_score_per_document(pairs).select(lit(False), "similarity")
    return pairs.select(lit(True).alias("is_pair"), "similarity").union(doc_scores)


def compute_summary_metrics(
    pairs: DataFrame, corpus: DataFrame, scopes: Mapping[str, float | None]
) -> DataFrame:
    """Return one row of dashboard metrics per named scope.

    Each scope maps to a minimum score, or to ``None`` for all pairs, including null scores.
    """

    def round_score(score: Column) -> Column:
        return coalesce(four_decimals(score).cast("double"), lit(0.0))

    def build_metrics(scope: str, min_score: float | None) -> Column:
        in_scope = lit(True) if min_score is None else col("similarity") >= min_score
        score = when(col("is_pair") & in_scope, col("similarity"))
        return struct(
            lit(scope).alias("scope"),
            count_if(col("is_pair") & in_scope).alias("total_pairs"),
            round_score(avg(score)).alias("avg_similarity"),
            round_score(F.max(score)).alias("max_similarity"),
            count_if(~col("is_pair") & in_scope).alias("connected_docs"),
        )

    metrics = array(
        *(build_metrics(scope, min_score) for scope, min_score in scopes.items())
    )
    summary = (
        _pair_and_document_scores(pairs).agg(metrics.alias("all")).select(inline("all"))
    )
    total_docs = filter_readable(corpus).agg(F.count("*")).scalar()
    return summary.select("scope", total_docs.alias("total_docs"), *summary.columns[1:])


def sweep_thresholds(pairs: DataFrame) -> DataFrame:
    """Return ``threshold_pct, total_pairs, connected_docs, avg_similarity`` for 0% to 100%."""
    steps = pairs.sparkSession.range(SLIDER_STEPS + 1, numPartitions=1)
    step_totals = (
        _pair_and_document_scores(filter_by_score(pairs, 0.0))
        .withColumn("threshold_pct", slider_step(col("similarity")))
        .unionByName(steps.select(col("id").cast("int").alias("threshold_pct")), True)
        .groupBy("threshold_pct")
        .agg(
            count_if("is_pair").alias("pairs"),
            count_if(~col("is_pair")).alias("documents"),
            F.sum(when(col("is_pair"), col("similarity"))).alias("score"),
        )
    )
    running_pairs, running_docs, running_score = (
        F.sum(name).over(Window.orderBy(desc("threshold_pct")))
        for name in ("pairs", "documents", "score")
    )
    return step_totals.select(
        "threshold_pct",
        running_pairs.alias("total_pairs"),
        running_docs.alias("connected_docs"),
        coalesce(try_divide(running_score, running_pairs), lit(0.0)).alias(
            "avg_similarity"
        ),
    )


def compute_score_bounds(pairs: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum score, and that range clipped to 0..1."""
    min_score = coalesce(F.min("similarity"), lit(0.0))
    max_score = coalesce(F.max("similarity"), lit(1.0))
    return pairs.agg(
        min_score.alias("min_similarity"),
        max_score.alias("max_similarity"),
        greatest(min_score, lit(0.0)).alias("range_low"),
        least(max_score, lit(1.0)).alias("range_high"),
    )


def compute_score_percentiles(
    pairs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return ``pct, similarity, score_count`` from a mergeable sketch (rank error <= 0.01%)."""
    fractions = [pct / 100 for pct in percentiles]
    sketch = pairs.agg(
        percentile_approx("similarity", fractions, 10_000).alias("scores"),
        F.count("similarity").alias("score_count"),
    )
    exploded = sketch.select("*", posexplode(lit(list(percentiles))).alias("at", "pct"))
    return exploded.select(
        "pct", get("scores", "at").alias("similarity"), "score_count"
    )


def with_document_sizes(pairs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add ``chars`` and ``words`` for both documents, and flag ``stale`` if either is missing."""
    profiles = profile_documents(skew.repartition_if_needed(corpus, "filename"))
    sizes = checkpoint(profiles.select(col("filename").alias("doc"), "chars", "words"))
    enriched = skew.lookup_both_sides(
        pairs, sizes, "doc", small=skew.measure(sizes).is_small
    )
    return enriched.withColumn("stale", col("chars1").isNull() | col("chars2").isNull())
