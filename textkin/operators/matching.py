"""Near-duplicate search and queries over the resulting links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    least,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from textkin.operators import banding, skew
from textkin.operators.lookalikes import merge_lookalikes
from textkin.operators.sets import (
    LINK_KEYS,
    SCORE_COLUMNS,
    SetIndex,
    expand_across,
    expand_links,
    score_links,
    score_links_across,
    total_pairs,
)
from textkin.settings import MatchSettings, require_positive
from textkin.storage import checkpoint


def build_search_index(
    documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> SetIndex:
    """Build an LSH index with lookalikes merged, for matching the documents against each other."""
    return merge_lookalikes(banding.build_index(documents, settings))


def score_candidate_links(index: SetIndex) -> DataFrame:
    """Return every candidate link in an LSH index with its exact similarity."""
    return score_links(banding.candidate_links(index), index.with_mates())


def find_matching_links(index: SetIndex, threshold: float) -> DataFrame:
    """Return the candidate links that meet the threshold."""
    return score_candidate_links(index).filter(col("similarity") >= threshold)


def score_candidate_links_across(left: SetIndex, right: SetIndex) -> DataFrame:
    """Score every candidate link between two LSH indexes, keeping ``copies2`` from ``right``."""
    links = (
        banding.cross_bucket_collisions(left, right)
        .selectExpr(*LINK_KEYS, "copies2")
        .distinct()
    )
    return score_links_across(links, left, right)


def near_duplicates(
    documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc1 < doc2, similarity`` for documents that share a band and meet the threshold.

    Scores are exact, but banding may miss pairs: with the default settings, recall is 27% at
    similarity 0.5, 84% at 0.7 and 98% at 0.8. Use ``exact_pairs`` for full recall.
    """
    index = build_search_index(documents, settings)
    return expand_links(
        find_matching_links(index, settings.threshold), index, "similarity"
    )


def find_matches_across(left: SetIndex, right: SetIndex, threshold: float) -> DataFrame:
    """Return ``doc1, doc2, similarity`` for the matches between two LSH indexes."""
    links = score_candidate_links_across(left, right).filter(
        col("similarity") >= threshold
    )
    return expand_across(links, left, right, "similarity")


def find_candidate_pairs(index: SetIndex) -> DataFrame:
    """Return ``doc1 < doc2, shared_bands`` for documents that share a bucket."""
    return expand_links(banding.candidate_links(index), index, "shared_bands")


def score_candidates(index: SetIndex) -> DataFrame:
    """Return ``doc1 < doc2, shared_count, union_count, similarity`` for every candidate pair."""
    return expand_links(score_candidate_links(index), index, *SCORE_COLUMNS)


def score_bucket_pairs(collisions: DataFrame, index: SetIndex) -> DataFrame:
    """Deduplicate bucket collisions into ``set_id1 < set_id2`` links and score them.

    ``band_bits`` is a bitmask of the bands the two sets share, indexed by band number modulo 64.
    """
    ordered_keys = least(*LINK_KEYS).alias("set_id1"), greatest(*LINK_KEYS).alias(
        "set_id2"
    )
    band_bits = expr("bit_or(shiftleft(1L, band1)) AS band_bits")
    links = (
        collisions.filter("set_id1 != set_id2").groupBy(*ordered_keys).agg(band_bits)
    )
    return score_links_across(links, index, index)


def count_buckets(index: SetIndex) -> DataFrame:
    """Return one row with the number of ``buckets`` in an LSH index."""
    # Each null key represents a single-document bucket.
    bucket_count = expr(
        "count(DISTINCT band_key) + count_if(band_key IS NULL) AS buckets"
    )
    return banding.band_rows(index.rows).agg(bucket_count)


def compute_run_counts(
    index: SetIndex,
    candidates: DataFrame,
    threshold: float,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Return one row of counts: ``documents, buckets, candidates, matches``.

    Each row of ``candidates`` has a ``similarity`` and the number of ``pairs`` it represents.
    Callers that can compute the ``count_buckets`` result more cheaply can pass it as ``buckets``.
    """
    aggregates = [
        index.rows.agg(F.count("*").alias("documents")),
        count_buckets(index) if buckets is None else buckets,
        candidates.agg(
            total_pairs().alias("candidates"),
            total_pairs(col("similarity") >= threshold).alias("matches"),
        ),
    ]
    counts = (
        aggregates[0].unionByName(aggregates[1], True).unionByName(aggregates[2], True)
    )
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns))


def get_top_pairs(links: DataFrame, index: SetIndex, limit: int) -> DataFrame:
    """Return the ``limit`` most similar document pairs for the links, breaking ties by name.

    Only links whose first pair ranks near the top can contribute. Within a link, the pair of the
    i-th and j-th members ranks no better than ``i * j / 2``, so few pairs need to be generated.
    """
    sorted_docs = sort_array(collect_list("doc")).alias("docs")
    first_members = index.first_members(limit + 1).groupBy("set_id").agg(sorted_docs)
    for side in "12":
        side_members = skew.suffix_columns(
            index.sized(first_members, "doc", "set_id"), side
        )
        links = links.join(side_members, "set_id" + side)
    first_pair = expr("sort_array(array(docs1[0], docs2[0]))")
    return (
        # Keep one extra link, because a self-link is ranked by its first member paired with itself.
        links.orderBy(desc("similarity"), first_pair)
        .limit(limit + 1)
        .selectExpr("*", "posexplode(docs1) AS (at, one)")
        .selectExpr("*", f"explode(slice(docs2, 1, {2 * limit} div (at + 1))) AS other")
        .filter("set_id1 != set_id2 OR one < other")
        .selectExpr(
            "least(one, other) AS doc1", "greatest(one, other) AS doc2", "similarity"
        )
        .orderBy(desc("similarity"), "doc1", "doc2")
        .limit(limit)
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each scored link in both directions, and each self-link once."""
    forward = struct(*LINK_KEYS)
    backward = struct(col("set_id2").alias("set_id1"), col("set_id1").alias("set_id2"))
    return links.select(inline(array_distinct(array(forward, backward))), "similarity")


def find_nearest_neighbours(
    index: SetIndex, threshold: float, count: int = 5
) -> DataFrame:
    """Return ``doc, rank_no, neighbour, similarity`` for each document's closest matches.

    Ties are broken by name. Duplicates have the same neighbours apart from themselves, so one list
    of ``count + 1`` neighbours is computed per set and reused for all of its members.
    """
    require_positive(count=count)
    rank_window = Window.partitionBy("owner").orderBy(desc("similarity"), "doc")
    set_neighbours = (
        _symmetrize_links(find_matching_links(index, threshold))
        .toDF("owner", "set_id", "similarity")
        .join(index.sized(index.first_members(count + 1)), "set_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count + 1)
        .groupBy(col("owner").alias("set_id"))
        .agg(
            sort_array(collect_list(struct("place", "doc", "similarity"))).alias(
                "closest"
            )
        )
    )
    doc_neighbours = F.slice(
        F.filter("closest", lambda entry: entry["doc"] != col("doc")), 1, count
    )
    return (
        index.lookup(index.members(), set_neighbours, "set_id", "inner")
        .select("doc", posexplode(doc_neighbours).alias("at", "entry"))
        .select(
            "doc",
            (col("at") + 1).alias("rank_no"),
            col("entry.doc").alias("neighbour"),
            "entry.similarity",
        )
    )


def screen_documents(
    query_index: SetIndex, index: SetIndex, threshold: float
) -> DataFrame:
    """Return ``doc, matches, best_match, best_similarity`` per document in the query LSH index."""
    min_names = index.rows.groupBy(col("set_id").alias("set_id2")).agg(
        F.min("doc").alias("name")
    )
    links = score_candidate_links_across(query_index, index).filter(
        col("similarity") >= threshold
    )
    match_stats = (
        index.lookup(checkpoint(links), min_names, "set_id2")
        .groupBy(col("set_id1").alias("set_id"))
        .agg(
            F.sum("copies2").alias("matches"),
            min_by("name", struct(-col("similarity"), "name")).alias("best_match"),
            F.max("similarity").alias("best_similarity"),
        )
    )
    screened_docs = query_index.lookup(query_index.members(), match_stats, "set_id")
    return screened_docs.fillna({"matches": 0}).drop("set_id")
