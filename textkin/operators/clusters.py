"""Duplicate clusters, reported per document instead of as a quadratic list of pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, sha2, struct, unhex

from textkin.operators import banding, skew
from textkin.operators.components import connected_components
from textkin.operators.sets import LINK_KEYS, SetIndex, score_links_across
from textkin.settings import MatchSettings
from textkin.storage import checkpoint

# Buckets with more distinct sets than this skip the all-pairs comparison.
CROWDED_BUCKET = 200


def exact_duplicate_groups(
    documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc, group_id, group_size, same_text`` for documents with identical shingle sets.

    ``group_id`` is the group's minimum ``doc``. ``same_text`` distinguishes verbatim copies of that
    document from reformatted ones. Texts are compared by SHA-256 digest to avoid shuffling them.
    """
    hashed_docs = documents.withColumn(
        "doc", struct("doc", unhex(sha2("text", 256)).alias("digest"))
    )
    members = checkpoint(
        banding.shingle_rows(hashed_docs, settings).select("doc.*", "set_id")
    )
    groups = members.groupBy("set_id").agg(
        F.min(struct("doc", "digest")).alias("first"), count("*").alias("group_size")
    )
    return skew.lookup(
        members, groups.filter(col("group_size") > 1), "set_id", "inner"
    ).select(
        "doc",
        col("first.doc").alias("group_id"),
        "group_size",
        (col("digest") == col("first.digest")).alias("same_text"),
    )


def _matching_edges(
    candidates: DataFrame, index: SetIndex, threshold: float
) -> DataFrame:
    links = (
        candidates.select(LINK_KEYS).filter(col("set_id1") != col("set_id2")).distinct()
    )
    # The hub of a large bucket is a skewed join key: it has one link per bucket member.
    matches = score_links_across(links, index, index).filter(
        col("similarity") >= threshold
    )
    return matches.select(LINK_KEYS).toDF("node1", "node2")


def _with_component(
    index: SetIndex, rows: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each set's ``component``, defaulting to its own ``set_id`` if it has no edges."""
    labelled = index.lookup(
        rows, components.withColumnRenamed("node", "set_id"), "set_id"
    )
    return labelled.withColumn("component", coalesce("component", "set_id"))


def _unresolved_pairs(
    index: SetIndex, large_buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the pairs in large buckets that could still connect two components.

    Every such pair has a member outside its bucket's largest component, so only those members
    are joined to the bucket.
    """
    members = checkpoint(
        _with_component(index, large_buckets.select("band_key", "set_id"), components)
    )
    largest_components = (
        members.groupBy("band_key", "component")
        .count()
        .groupBy("band_key")
        .agg(max_by("component", struct("count", "component")).alias("largest"))
    )
    other_members = skew.lookup(members, largest_components, "band_key").filter(
        "component != largest"
    )
    pairs = skew.skew_join(checkpoint(other_members), members, "band_key")
    return pairs.filter(
        (col("component2") == col("largest1")) | (col("component1") < col("component2"))
    )


def set_components(index: SetIndex, threshold: float) -> DataFrame:
    """Return the connected components of matching sets as ``node, component``.

    A bucket of near-duplicates has quadratically many matches, but only a few are needed to connect
    it. Members of a large bucket are therefore compared with a single hub first, and then only
    across the resulting components. The components are the same as if every candidate were scored.
    """
    if index.hot_buckets is None:
        candidates = banding.bucket_collisions(index)
        return connected_components(_matching_edges(candidates, index, threshold))

    postings = index.postings().select("set_id", "band_key")
    buckets = postings.groupBy("band_key").agg(
        count("*").alias("sets"), F.min("set_id").alias("hub")
    )
    shared_postings = checkpoint(
        skew.lookup(postings, buckets.filter("sets > 1"), "band_key", "inner")
    )
    is_large_bucket = col("sets") > CROWDED_BUCKET
    small_buckets = shared_postings.filter(~is_large_bucket).select(
        "band_key", "set_id"
    )
    large_buckets = shared_postings.filter(is_large_bucket)

    candidates = skew.skew_self_join(
        small_buckets, "band_key", "set_id", hot=None
    ).select(LINK_KEYS)
    candidates = candidates.union(large_buckets.select("hub", "set_id"))
    components = connected_components(_matching_edges(candidates, index, threshold))
    if large_buckets.isEmpty():
        return components
    cross_edges = _matching_edges(
        _unresolved_pairs(index, large_buckets, components), index, threshold
    )
    return connected_components(cross_edges.union(components))


def duplicate_clusters(index: SetIndex, threshold: float) -> DataFrame:
    """Return ``doc, cluster_id, cluster_size`` for every document in an LSH index.

    A cluster is a connected component of the match graph, identified by its minimum ``doc``.
    """
    members = index.members()
    sets = members.groupBy("set_id").agg(
        F.min("doc").alias("first"), count("*").alias("copies")
    )
    sets = checkpoint(_with_component(index, sets, set_components(index, threshold)))
    clusters = sets.groupBy("component").agg(
        F.min("first").alias("cluster_id"), F.sum("copies").alias("cluster_size")
    )
    set_clusters = index.lookup(
        sets.select("set_id", "component"), clusters, "component"
    )
    return index.lookup(members, set_clusters, "set_id").select(
        "doc", "cluster_id", "cluster_size"
    )
