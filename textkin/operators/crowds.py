"""Skew handling for large near-duplicate clusters, which have many more links than sets.

Scoring a link shuffles the elements of one of its sets, and a bucket's link count is quadratic in
its size. Sets in hot buckets are therefore shuffled with their elements and scored directly in each
tile of the self-join. The remaining buckets produce a bounded number of links per set.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, ceil, col, expr

from textkin.operators import matching, skew
from textkin.operators.sets import (
    LINK_KEYS,
    SetIndex,
    build_band_postings,
    document_pair_count,
    with_scores,
)

# Maximum number of sets in a bucket that is scored link by link. Above this, with typical settings,
# a set has more links in one bucket than it has bands, so shuffling it once per band is cheaper.
MAX_LINKED_SETS = 32


def _score_skewed_buckets(index: SetIndex, hot_buckets: DataFrame) -> DataFrame:
    """Score the links whose first shared bucket is in ``hot_buckets``."""
    hot_keys = hot_buckets.select("band_key")
    hot_set_ids = index.shared_postings.join(hot_keys, "band_key", "left_semi").select(
        "set_id"
    )
    sets = SetIndex(skew.apply_bloom_filter(index.rows, "set_id", hot_set_ids)).sets(
        "size", "elements", "bands"
    )
    postings = (
        build_band_postings(sets, "copies", "size", "elements", "bands")
        .join(hot_keys, "band_key", "left_semi")
        .withColumn("earlier", expr("array_compact(slice(bands, 1, band))"))
        .drop("bands", "band")
    )
    collisions = skew.skew_self_join(postings, "band_key", "set_id", hot_buckets)
    is_first_collision = ~arrays_overlap("earlier1", "earlier2")
    return with_scores(
        collisions.filter((document_pair_count() > 0) & is_first_collision)
    )


def matching_links(index: SetIndex, threshold: float) -> DataFrame:
    """Return ``set_id1, set_id2, similarity`` for the candidate links that meet the threshold."""
    columns = [*LINK_KEYS, "similarity"]
    max_sets = min(MAX_LINKED_SETS, skew.TILE_ROWS)
    hot_buckets = (
        None
        if index.is_small
        else skew.find_hot_keys(index.shared_postings, "band_key", max_sets)
    )
    if hot_buckets is None:
        return matching.find_matching_links(index, threshold).select(*columns)
    hot_buckets = hot_buckets.withColumn(
        "blocks", ceil(col("blocks") * max_sets / skew.TILE_ROWS)
    )
    hot_matches = _score_skewed_buckets(index, hot_buckets).filter(
        col("similarity") >= threshold
    )
    other_matches = matching.find_matching_links(
        index.without_buckets(hot_buckets), threshold
    )
    # Deduplicate: a pair can collide first in a hot bucket and again in a small one.
    return hot_matches.select(*columns).union(other_matches.select(*columns)).distinct()
