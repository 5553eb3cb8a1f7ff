"""Measure document overlap between sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    shiftright,
    struct,
    when,
)

from textkin.operators import crowds, matching
from textkin.operators.sets import SetIndex, expand_across, unordered_pair_count
from textkin.settings import MatchSettings


def compute_source_overlap(
    documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Aggregate the matches among ``doc, source, text`` rows by source pair.

    Returns ``source1 <= source2, matches, connected_docs, avg_similarity``. Documents are grouped
    by set and source, and matches are counted between those groups, so individual document pairs
    are never enumerated.
    """
    docs_with_source = documents.select(struct("doc", "source").alias("doc"), "text")
    index = matching.build_search_index(docs_with_source, settings)
    source_groups = SetIndex(
        index.rows.groupBy("set_id", "doc.source")
        .agg(count("*").alias("copies"))
        .select("set_id", struct("source", "set_id", "copies").alias("doc")),
        part_of=index,
    )
    links = crowds.matching_links(index, settings.threshold)
    left, right = col("doc1"), col("doc2")
    pair_count = when(left == right, unordered_pair_count("doc1.copies")).otherwise(
        left["copies"] * right["copies"]
    )
    # Emit each pair under both of its groups so each group is counted once. This doubles the sums.
    group_totals = (
        expand_across(links, source_groups, source_groups, "similarity")
        .filter(
            ((left["set_id"] != right["set_id"]) | (left <= right)) & (pair_count > 0)
        )
        .select(
            least(left["source"], right["source"]).alias("source1"),
            greatest(left["source"], right["source"]).alias("source2"),
            pair_count.alias("pairs"),
            "similarity",
            inline(array(left, right)),
        )
        .groupBy("source1", "source2", "source", "set_id", "copies")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum(col("pairs") * col("similarity")).alias("score"),
        )
    )
    return group_totals.groupBy("source1", "source2").agg(
        shiftright(F.sum("pairs"), 1).alias("matches"),
        F.sum("copies").alias("connected_docs"),
        (F.sum("score") / F.sum("pairs")).alias("avg_similarity"),
    )
