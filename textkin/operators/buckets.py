"""Diagnostics for the buckets of an LSH index: sizes, members and pair generation cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    desc,
    first,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
)

from textkin.operators import skew
from textkin.operators.banding import band_rows
from textkin.operators.ordering import rank_top_rows
from textkin.operators.sets import SetIndex, unordered_pair_count
from textkin.storage import checkpoint


def bucket_sizes(index: SetIndex) -> DataFrame:
    """Return ``band_key, bucket_size`` for every bucket, including singletons."""
    return (
        band_rows(index.rows).groupBy("band_key").agg(F.count("*").alias("bucket_size"))
    )


def bucket_listing(index: SetIndex, separator: str = "/") -> DataFrame:
    """Return ``band, first_member, bucket_size, members``, with the members joined into a string.

    Large buckets are range-partitioned, then sorted and concatenated per partition, so only the
    partial strings are merged. The output row still grows with the bucket; ``band_rows`` provides
    the same data as one short row per member.
    """
    members = band_rows(index.rows).select("band_key", "band", "doc")
    sorted_names = sort_array(collect_list("doc")).cast("array<string>")
    aggregations = (
        F.min("doc").alias("first_member"),
        F.count("*").alias("bucket_size"),
        array_join(sorted_names, separator).alias("members"),
    )
    hot_keys = skew.find_hot_keys(members, "band_key", skew.LOOKUP_ROWS)
    if hot_keys is None:
        return members.groupBy("band_key", "band").agg(*aggregations).drop("band_key")
    small_buckets = (
        members.join(hot_keys, "band_key", "left_anti")
        .groupBy("band_key", "band")
        .agg(*aggregations)
    )
    partial_aggregates = (
        members.join(hot_keys, "band_key", "left_semi")
        .repartitionByRange("band_key", "doc")
        .groupBy("band_key", "band", spark_partition_id())
        .agg(*aggregations)
    )
    sorted_partials = sort_array(collect_list(struct("first_member", "members")))[
        "members"
    ]
    large_buckets = partial_aggregates.groupBy("band_key", "band").agg(
        F.min("first_member"),
        F.sum("bucket_size"),
        array_join(sorted_partials, separator),
    )
    return small_buckets.union(large_buckets).drop("band_key")


def hot_buckets(index: SetIndex, count: int = 20) -> DataFrame:
    """Return the largest buckets with their pair count, share of all pairs and distinct set count."""
    sets = index.rows.groupBy("set_id").agg(
        F.min("doc").alias("first"),
        F.count("*").alias("copies"),
        first("bands").alias("bands"),
    )
    buckets = checkpoint(
        sets.select("first", "copies", posexplode("bands").alias("band", "band_key"))
        .groupBy("band", "band_key")
        .agg(
            F.min("first").alias("first_member"),
            F.sum("copies").alias("bucket_size"),
            unordered_pair_count("sum(copies)").alias("bucket_pairs"),
            F.count("*").alias("distinct_sets"),
        )
        .drop("band_key")
    )
    total_pairs = buckets.agg(F.sum("bucket_pairs")).scalar()
    work_share = coalesce(try_divide("bucket_pairs", total_pairs), lit(0.0))
    top_buckets = rank_top_rows(
        buckets, [desc("bucket_size"), "band", "first_member"], count, "rank_no"
    )
    return top_buckets.select(
        *top_buckets.columns[:-1], work_share.alias("work_share"), "distinct_sets"
    )
