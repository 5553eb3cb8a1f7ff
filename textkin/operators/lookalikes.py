"""Merge near-duplicates that are equivalent for matching, such as a mass-mailed form letter.

These documents have distinct sets but hash to the same buckets, which leads to an all-pairs
comparison. However, an element or band key unique to one document can never be shared. Documents
with the same set size that agree on all other values are *lookalikes*: they have the same
candidates and scores, so they can be treated as copies of one set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sha2,
    sort_array,
    struct,
    to_json,
)

from textkin.operators import skew
from textkin.operators.sets import SetIndex
from textkin.storage import checkpoint

# Finding lookalikes requires counting every element, so it only runs when hot buckets contain more
# than this many pairs per indexed document.
WORTHWHILE_PAIRS = 1_000


def _estimate_hot_pair_count(index: SetIndex) -> float:
    hot_buckets = index.measure_during(lambda: index.hot_buckets)
    if hot_buckets is None:
        return 0
    return hot_buckets.agg(F.sum(F.pow(col("blocks") * skew.TILE_ROWS, 2) / 2)).first()[
        0
    ]


def _collect_shared_values(
    index: SetIndex, sets: DataFrame, array_col: str
) -> DataFrame:
    """For each set, collect the sorted ``array_col`` values that also occur in another document."""
    values = index.rows.select(explode(array_col).alias("value"))
    shared_values = values.groupBy("value").count().filter("count > 1").drop("count")
    set_values = sets.select("set_id", explode(array_col).alias("value"))
    return (
        skew.lookup(
            set_values, shared_values, "value", "inner", index.size.fits(array_col)
        )
        .groupBy("set_id")
        .agg(sort_array(collect_list("value")).alias("shared_" + array_col))
        .hint("merge")
    )


def merge_lookalikes(index: SetIndex) -> SetIndex:
    """Return an LSH index in which lookalikes in hot buckets share one ``set_id``.

    Their ``size`` is preserved, their unique elements are dropped and their unique band keys are
    set to null. Links and scores within the index are unchanged, and a set's self-link may score
    below 1.0. The result must not be matched against another index.
    """
    if _estimate_hot_pair_count(index) <= WORTHWHILE_PAIRS * index.size.rows:
        return index
    postings = index.rows.withColumn("band_key", explode("bands"))
    hot_index = SetIndex(postings.join(index.hot_buckets, "band_key", "left_semi"))
    sets = checkpoint(hot_index.sets("size", "elements", "bands"))
    pruned_sets = checkpoint(
        sets.join(_collect_shared_values(index, sets, "elements"), "set_id")
        .join(_collect_shared_values(index, sets, "bands"), "set_id")
        .selectExpr(
            "set_id",
            "size",
            "shared_elements AS elements",
            "transform(bands, key -> if(array_contains(shared_bands, key), key, NULL)) AS bands",
        )
        .withColumn("looks", sha2(to_json(struct("size", "elements", "bands")), 256))
    )
    canonical_ids = pruned_sets.groupBy("looks").agg(F.min("set_id").alias("leader"))
    replacements = index.lookup(pruned_sets, canonical_ids, "looks").selectExpr(
        "set_id", "leader", "elements AS shared_elements", "bands AS shared_bands"
    )
    merged = skew.lookup(index.rows, replacements, "set_id", small=index.size.is_small)
    return SetIndex.build(
        merged.selectExpr(
            "doc",
            "coalesce(leader, set_id) AS set_id",
            "size",
            "coalesce(shared_elements, elements) AS elements",
            "coalesce(shared_bands, bands) AS bands",
        )
    )
