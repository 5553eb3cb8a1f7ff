"""Word-set similarity: compare texts as unordered sets of single words.

Standard LSH for these sets uses a few hash tables with one MinHash each. On prose, any two texts
that share a word can then collide, so the candidates are a fixed fraction of all pairs. Here each
table is replaced by enough multi-hash bands to give at least the same recall above the threshold,
while unrelated texts rarely collide. The bands depend only on the settings, so whether two texts
are paired never depends on the other rows in the dataset.

In a large table, random collisions still outnumber the texts, so the sets are banded and scored
in a block join. A join on band keys is used only for very large tables with long bands.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from textkin.functions.minhash import fast_band_keys, compute_band_key_matrix
from textkin.functions.text import content_words, whitespace_tokens
from textkin.operators import blocks, skew
from textkin.operators.sets import (
    LINK_KEYS,
    SetIndex,
    expand_across,
    expand_links,
    score_links,
    score_links_across,
    build_set_rows,
)
from textkin.session import run_concurrently
from textkin.settings import WordSetSettings
from textkin.storage import checkpoint

DISTANCE_JOIN = WordSetSettings(above=0.4, tables=3)

# Maximum sets per document and bucket to self-join; their same-document pairs are discarded later.
MAX_IDLE_MATES = 32

_MAX_ROWS = 5

# Scoring a candidate costs about as much as joining on this many band keys.
_CANDIDATE_COST = 1.5

# Cost of recomputing band keys for each block pair, per text pair and band, in the same unit.
BLOCK_PAIR_COST = 2e-7

# The typical similarity of unrelated texts.
_BACKGROUND = 0.01


def bands_needed(settings: WordSetSettings, rows: int) -> int:
    """Return how many bands of ``rows`` hashes reach the tables' recall at and above the threshold."""
    if rows == 1:
        return settings.tables
    ratio = math.log1p(-settings.above) / math.log1p(-(settings.above**rows))
    return math.ceil(settings.tables * ratio)


def _estimate_join_cost(
    texts: int, rows: int, background_similarity: float = _BACKGROUND
) -> float:
    """Estimate the cost per text and band of a join on band keys."""
    random_collisions = texts / 2 * background_similarity**rows
    return 1 + _CANDIDATE_COST * random_collisions


def recommend_rows_per_band(
    settings: WordSetSettings, texts: int, background_similarity: float = _BACKGROUND
) -> int:
    """Return the cheapest ``rows`` setting for this many texts. It is never applied automatically.

    ``background_similarity`` is the typical similarity of unrelated texts.
    """

    def cost_per_text(rows: int) -> float:
        return bands_needed(settings, rows) * _estimate_join_cost(
            texts, rows, background_similarity
        )

    return min(
        range(2, _MAX_ROWS + 1) if settings.above > 0 else [1], key=cost_per_text
    )


def _should_use_block_join(index: SetIndex, settings: WordSetSettings) -> bool:
    index.measure()
    return index.size.rows / 2 * BLOCK_PAIR_COST <= _estimate_join_cost(
        index.size.rows, settings.rows
    )


def _build_index(
    documents: DataFrame, tokens: Column, is_balanced: bool = False
) -> SetIndex:
    """Index the non-empty token sets. Band keys are not stored, as they are larger than the sets."""
    documents = (
        documents if is_balanced else skew.repartition_wide_rows(documents, "doc")
    )
    sets = build_set_rows(documents, array_distinct(tokens)).drop("strings")
    return SetIndex.build(sets.filter("size > 0"))


def _build_postings(
    sets: DataFrame, settings: WordSetSettings, *columns: str
) -> DataFrame:
    """Return ``set_id, band_key`` and the given columns for every band of every distinct set."""
    num_bands = bands_needed(settings, settings.rows)
    band_keys = fast_band_keys("elements", num_bands, settings.rows, settings.seed)
    return skew.repartition_if_needed(sets, "set_id").select(
        "set_id", explode(band_keys).alias("band_key"), *columns
    )


def _exceeds_threshold(settings: WordSetSettings) -> Column:
    return col("similarity") > settings.above


def _iter_band_candidates(
    settings: WordSetSettings, one: blocks.Block, other: blocks.Block
) -> Iterator[blocks.Candidates]:
    """Yield set pairs with a common band key and different owners from two owner-sorted blocks.

    A set whose documents should be paired with each other is also paired with itself.
    """
    if one is other:
        shared_rows = np.flatnonzero(one.table["shared"])
        yield one, shared_rows, one, shared_rows
    band_params = bands_needed(settings, settings.rows), settings.rows, settings.seed
    sides = [one] if one is other else [one, other]
    postings, bucket_offset = [[] for _ in sides], 0
    for band_keys in zip(
        *(compute_band_key_matrix(side.elements, *band_params) for side in sides)
    ):
        encoded = pa.array(np.concatenate(band_keys)).dictionary_encode()
        bucket_ids = np.split(
            encoded.indices.to_numpy().astype(np.int64), [len(one.sizes)]
        )
        left_counts, right_counts = (
            np.bincount(ids, minlength=len(encoded.dictionary)) for ids in bucket_ids
        )
        has_collision = (
            left_counts > 1 if one is other else left_counts * right_counts > 0
        )
        for chunks, ids in zip(postings, bucket_ids):
            rows = np.flatnonzero(has_collision[ids])
            chunks.append((bucket_offset + ids[rows]) << blocks.ROW_BITS | rows)
        bucket_offset += len(encoded.dictionary)
    del band_keys
    postings = [np.sort(np.concatenate(chunks)) for chunks in postings]

    # Probe only for larger owner ids, so pairs of parts within one document are never materialized.
    for probe_block, probe_postings, build_block, build_postings in zip(
        sides, postings, sides[::-1], postings[::-1]
    ):
        start = np.searchsorted(
            build_block.table["owner"], probe_block.table["owner"], "right"
        )
        end = np.full(len(start), len(build_block.sizes))
        for rows, matched_rows, _ in blocks.meetings(
            probe_postings, build_postings, start, end
        ):
            yield probe_block, rows, build_block, matched_rows


def _build_set_blocks(
    index: SetIndex, settings: WordSetSettings, *agg_exprs: Column
) -> DataFrame:
    """Build blocks of ``size, elements, docs`` and ``agg_exprs`` per set; hot sets span many rows."""
    rows = index.rows.withColumn("part", lit(0))
    if index.hot_sets is not None:
        salt = expr(skew.assign_block_sql("blocks", "doc"))
        rows = rows.join(index.hot_sets, "set_id", "left").withColumn("part", salt)
    block_rows = blocks.deal(
        rows, ["set_id", "part"], bands_needed(settings, settings.rows)
    )
    sets = block_rows.groupBy("block", "set_id", "part", "size").agg(
        F.first("elements").alias("elements"),
        collect_list("doc").alias("docs"),
        *agg_exprs,
    )
    return sets.drop("set_id", "part")


def _find_pairs_by_block(
    settings: WordSetSettings, sets: DataFrame, other_sets: DataFrame | None = None
) -> DataFrame:
    """Return ``doc1, doc2, similarity`` with ``owner1 <= owner2``, exploded without a shuffle."""
    generate_candidates = partial(_iter_band_candidates, settings)
    return (
        blocks.close_pairs(
            sets, generate_candidates, settings.above, "owner", other_sets
        )
        .filter(_exceeds_threshold(settings))
        .selectExpr("explode(docs1) AS doc1", "docs2", "similarity", "owner1", "owner2")
        .selectExpr("doc1", "explode(docs2) AS doc2", "similarity", "owner1", "owner2")
    )


def _find_pairs_above_threshold(
    index: SetIndex, settings: WordSetSettings, document_col: str | None = None
) -> DataFrame:
    """Find pairs above the threshold, skipping most whose parts share a ``document_col`` value."""
    use_block_join = _should_use_block_join(index, settings)
    # Each salted row of a hot set has its own owner, so they pair like any other identical sets.
    owner = xxhash64("set_id", "part") if use_block_join else xxhash64("set_id")
    is_shared = count("*") > 1
    if document_col:
        is_shared = F.min(document_col) != F.max(document_col)
        owner = when(is_shared, owner).otherwise(xxhash64(F.min(document_col)))
    agg_exprs = owner.alias("owner"), is_shared.alias("shared")
    if use_block_join:
        return (
            _find_pairs_by_block(
                settings, _build_set_blocks(index, settings, *agg_exprs)
            )
            .filter("owner1 != owner2 OR doc1 < doc2")
            .selectExpr(
                "least(doc1, doc2) AS doc1",
                "greatest(doc1, doc2) AS doc2",
                "similarity",
            )
        )
    elements = F.first("elements").alias("elements")
    sets = checkpoint(index.rows.groupBy("set_id").agg(elements, *agg_exprs))
    postings = _build_postings(sets, settings, "owner")
    candidates = index.measure_during(
        lambda: _find_bucket_pairs(postings, has_owners=bool(document_col))
    )
    links = (
        candidates.filter("owner1 != owner2")
        .select(least(*LINK_KEYS), greatest(*LINK_KEYS))
        .toDF(*LINK_KEYS)
    )
    matches = score_links(links.distinct(), index).filter(_exceeds_threshold(settings))
    self_links = sets.filter("shared").select("set_id", "set_id", lit(1.0))
    return expand_links(
        matches.select(*LINK_KEYS, "similarity").union(self_links), index, "similarity"
    )


def _find_bucket_pairs(postings: DataFrame, has_owners: bool) -> DataFrame:
    """Return the pairs of sets in each bucket that has more than one owner."""
    buckets = checkpoint(
        postings.groupBy("band_key")
        .agg(
            count("*").alias("count"),
            (F.min("owner") != F.max("owner")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    postings, hot_keys = run_concurrently(
        postings.sparkSession,
        lambda: checkpoint(skew.semi_join(postings, buckets.select("band_key"))),
        lambda: skew.find_hot_keys_from_counts(buckets, "band_key", skew.TILE_ROWS),
    )
    if hot_keys is None or not has_owners:
        return skew.skew_self_join(postings, "band_key", "set_id", hot_keys)

    # Rank each bucket's hot owners and join each only to lower ranks; all other owners have rank 0.
    bucket_owner_key = xxhash64("band_key", "owner").alias("seat")
    bucket_window = Window.partitionBy("band_key")
    hot_owners = (
        postings.groupBy("band_key", "owner")
        .count()
        .filter(col("count") > MAX_IDLE_MATES)
    )
    hot_owners = checkpoint(
        hot_owners.withColumn("turn", row_number().over(bucket_window.orderBy("owner")))
    )
    max_ranks = hot_owners.groupBy("band_key").agg(F.max("turn").alias("turns"))
    is_small = skew.measure(hot_owners).is_small
    ranked = postings.select("*", bucket_owner_key)
    ranked = skew.lookup(
        ranked, hot_owners.select(bucket_owner_key, "turn"), "seat", small=is_small
    )
    ranked = checkpoint(
        skew.lookup(ranked, max_ranks, "band_key", small=is_small).fillna(0)
    )

    def with_join_key(rows: DataFrame) -> DataFrame:
        return rows.select(
            "set_id", "owner", xxhash64("band_key", "turn").alias("meeting")
        )

    regular_postings = ranked.filter("turn = 0").select("set_id", "owner", "band_key")
    higher_ranks = explode(sequence(col("turn") + 1, "turns"))
    replicated = ranked.filter("turn < turns").withColumn("turn", higher_ranks)
    return skew.skew_self_join(
        regular_postings, "band_key", "set_id", hot_keys
    ).unionByName(
        skew.skew_join(
            with_join_key(ranked.filter("turn > 0")),
            with_join_key(replicated),
            "meeting",
        )
    )


def find_similar_pairs(
    documents: DataFrame, settings: WordSetSettings = WordSetSettings()
) -> DataFrame:
    """Return ``doc1 < doc2, similarity`` for documents with similar word sets, ignoring stop words.

    Scores are exact, but some pairs may be missed. Documents without words are never paired.
    """
    return _find_pairs_above_threshold(
        _build_index(documents, content_words("text")), settings
    )


def _deduplicate_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("doc_id", "text").agg(F.min("position").alias("position"))


def find_similar_parts(
    parts: DataFrame, position_col: str, settings: WordSetSettings = WordSetSettings()
) -> DataFrame:
    """Find similar parts, such as lines or versions, across different documents.

    ``parts`` has ``doc_id``, ``text`` and the column named by ``position_col``. Texts are
    deduplicated per document, keeping the first. Returns ``doc1, position1, doc2, position2,
    similarity`` with ``doc1 < doc2``. Any number of documents may contain many near-duplicate
    parts, as those are not compared with each other.
    """
    parts = parts.select("doc_id", "text", col(position_col).alias("position"))
    if is_balanced := skew.is_scan_balanced(parts):
        unique_parts, duplicate_parts = skew.split_by_key_uniqueness(
            parts, "doc_id", "text"
        )
        deduplicated = unique_parts.unionByName(_deduplicate_parts(duplicate_parts))
    else:
        deduplicated = _deduplicate_parts(parts)
    keyed_parts = deduplicated.select(struct("doc_id", "position").alias("doc"), "text")
    return (
        _find_pairs_above_threshold(
            _build_index(keyed_parts, content_words("text"), is_balanced),
            settings,
            "doc.doc_id",
        )
        .filter("doc1.doc_id != doc2.doc_id")
        .select("doc1.*", "doc2.*", "similarity")
        .toDF("doc1", "position1", "doc2", "position2", "similarity")
    )


def distance_self_join(
    documents: DataFrame, settings: WordSetSettings = DISTANCE_JOIN
) -> DataFrame:
    """Return ``doc1, doc2, distance`` on raw whitespace tokens, with self-pairs and both directions."""
    index = _build_index(documents, whitespace_tokens(col("text")))
    symmetric_pairs = _find_pairs_above_threshold(index, settings).selectExpr(
        "stack(2, doc1, doc2, doc2, doc1) AS (doc1, doc2)", "1 - similarity AS distance"
    )
    return symmetric_pairs.union(index.rows.select("doc", "doc", lit(0.0)))


def _apply_length_filter(
    first: SetIndex, second: SetIndex, settings: WordSetSettings
) -> list[SetIndex]:
    """Drop the sets in each index that are too large or too small to match any set in the other."""
    sizes1, sizes2 = (
        skew.suffix_columns(index.rows.select("size").distinct(), suffix)
        for index, suffix in ((first, "1"), (second, "2"))
    )
    # Jaccard similarity is highest when one set is a subset of the other.
    max_similarity = least("size1", "size2") / greatest("size1", "size2")

    def prune_index(
        index: SetIndex, index_sizes: DataFrame, other_sizes: DataFrame
    ) -> SetIndex:
        sizes = index_sizes.join(
            other_sizes.hint("broadcast"), max_similarity > settings.above, "left_semi"
        )
        sizes = checkpoint(sizes.toDF("size")).hint("broadcast")
        return SetIndex(
            index.rows.join(sizes, "size", "left_semi").select(*index.rows.columns)
        )

    return run_concurrently(
        first.rows.sparkSession,
        lambda: prune_index(first, sizes1, sizes2),
        lambda: prune_index(second, sizes2, sizes1),
    )


def distance_join(
    left: DataFrame, right: DataFrame, settings: WordSetSettings = DISTANCE_JOIN
) -> DataFrame:
    """Return ``doc1`` from ``left``, ``doc2`` from ``right`` and ``distance`` on whitespace tokens."""
    left_index, right_index = (
        _build_index(side, whitespace_tokens(col("text"))) for side in (left, right)
    )
    left_index, right_index = _apply_length_filter(left_index, right_index, settings)
    if _should_use_block_join(left_index, settings) and _should_use_block_join(
        right_index, settings
    ):
        sides = (
            _build_set_blocks(index, settings, lit(owner).alias("owner"))
            for owner, index in enumerate((left_index, right_index))
        )
        pairs = _find_pairs_by_block(settings, *sides)
        return pairs.selectExpr("doc1", "doc2", "1 - similarity AS distance")
    postings = (
        _build_postings(index.sets("elements"), settings)
        for index in (left_index, right_index)
    )
    candidates = right_index.measure_during(
        lambda: skew.skew_join(*postings, "band_key")
    )
    scored = score_links_across(
        candidates.select(*LINK_KEYS).distinct(), left_index, right_index
    )
    matches = scored.filter(_exceeds_threshold(settings)).withColumn(
        "distance", 1 - col("similarity")
    )
    return expand_across(matches, left_index, right_index, "distance")
