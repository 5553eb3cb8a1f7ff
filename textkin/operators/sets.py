"""Index documents as sets, and expand set pairs back into document pairs.

Every search compares distinct sets rather than documents, so a million copies of a text cost the
same as one. The result is a table of *links*: ``set_id1, set_id2`` and the number of document
``pairs`` the link represents. A set with multiple copies is linked to itself.

Counts, rankings and clusters are computed from links. Document pairs are only enumerated when a
caller requests them.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, xxhash64
from pyspark.sql.types import StringType

from textkin.functions.similarity import (
    fingerprint,
    hash_elements,
    jaccard_from_counts,
    shared_count,
)
from textkin.operators import skew
from textkin.session import run_concurrently
from textkin.storage import checkpoint, materialize

LINK_KEYS = ["set_id1", "set_id2"]
SCORE_COLUMNS = ["shared_count", "union_count", "similarity"]


class SetIndex:
    """One row per document: ``doc, set_id, size, elements``, plus ``bands`` if it has a signature.

    The rows are read several times, so they should come from a table or a checkpoint. An index
    that is ``part_of`` another reuses the parent's size statistics instead of computing its own.
    """

    def __init__(self, rows: DataFrame, part_of: "SetIndex | None" = None) -> None:
        self.rows = rows
        self._part_of = part_of

    @classmethod
    def build(cls, rows: DataFrame) -> "SetIndex":
        """Build an index by materializing the rows to shared storage."""
        return cls(materialize(rows))

    @cached_property
    def size(self) -> skew.TableSize:
        """The document count and the size of each column in bytes."""
        return self._part_of.size if self._part_of else skew.measure(self.rows)

    @property
    def is_small(self) -> bool:
        """Whether the ids and elements can be broadcast to avoid a shuffle in joins."""
        return self.size.fits("doc", "set_id", "size", "elements")

    @cached_property
    def hot_buckets(self) -> DataFrame | None:
        """The band keys shared by enough distinct sets to require a tiled join."""
        return skew.find_hot_keys(self.shared_postings, "band_key", skew.TILE_ROWS)

    @cached_property
    def hot_sets(self) -> DataFrame | None:
        """The sets with so many copies that their pairs must be expanded in blocks."""
        return skew.find_hot_keys(self.rows, "set_id", skew.TILE_ROWS)

    def measure_during[T](self, action: Callable[[], T]) -> T:
        """Run an action while computing the statistics needed for scoring and pair expansion."""
        spark = self.rows.sparkSession
        return run_concurrently(
            spark, action, lambda: self.size, lambda: self.hot_sets
        )[0]

    def measure(self) -> None:
        """Compute and cache ``size`` and ``hot_sets`` concurrently."""
        run_concurrently(
            self.rows.sparkSession, lambda: self.size, lambda: self.hot_sets
        )

    def sets(self, *columns: str) -> DataFrame:
        """Return one row per set with its ``copies`` and ``columns``, which all copies share."""
        first_values = (expr(f"first({name}) AS {name}") for name in columns)
        return self.rows.groupBy("set_id").agg(
            expr("count(*) AS copies"), *first_values
        )

    def count_copies(self) -> DataFrame:
        """Return ``sets`` checkpointed for reuse, and populate ``hot_sets`` from its counts."""
        counts = checkpoint(self.sets())
        self.hot_sets = skew.find_hot_keys_from_counts(
            counts.toDF("set_id", "count"), "set_id", skew.TILE_ROWS
        )
        return counts

    def sets_in_place(self, *columns: str) -> DataFrame:
        """Return ``sets`` for wide columns. In a large index, most unique rows skip the shuffle."""
        if self.is_small:
            return self.sets(*columns)
        unique_rows, possible_duplicates = skew.split_by_key_uniqueness(
            self.rows, "set_id"
        )
        unique_rows = unique_rows.selectExpr("set_id", "1L AS copies", *columns)
        return unique_rows.union(SetIndex(possible_duplicates).sets(*columns))

    def postings(self) -> DataFrame:
        """Return ``set_id, copies, band, band_key`` for each distinct set and band."""
        return build_band_postings(self.sets("bands"), "copies")

    @cached_property
    def shared_postings(self) -> DataFrame:
        """The ``postings``, with nearly all singleton buckets pruned if the index is large."""
        if self.size.is_small:
            return self.postings()
        grouped = prune_singleton_postings(build_band_postings(self.rows)).groupBy(
            "set_id", "band", "band_key"
        )
        return checkpoint(grouped.agg(F.count("*").alias("copies")))

    def without_buckets(self, excluded_keys: DataFrame) -> "SetIndex":
        """Return an index with no links via the given band keys, which must cover all hot keys."""
        filtered = SetIndex(self.rows, part_of=self)
        filtered.shared_postings = self.shared_postings.join(
            excluded_keys, "band_key", "left_anti"
        )
        filtered.hot_buckets, filtered.hot_sets = None, self.hot_sets
        return filtered

    def with_mates(self) -> "SetIndex":
        """Return the sets to score. A large banded index drops most sets that share no bucket."""
        if self.is_small:
            return self
        candidates = skew.apply_bloom_filter(
            self.rows, "set_id", self.shared_postings.select("set_id")
        )
        return SetIndex(checkpoint(candidates.drop("bands")), part_of=self)

    def members(self) -> DataFrame:
        """Return ``doc, set_id`` for every document."""
        return self.rows.select("doc", "set_id")

    def first_members(self, count: int) -> DataFrame:
        """Return ``doc, set_id`` for the first ``count`` documents of each set, ordered by id.

        Spark also applies the limit before the shuffle, so no task receives all of a huge set.
        """
        row_number = F.row_number().over(Window.partitionBy("set_id").orderBy("doc"))
        ranked = self.members().withColumn("place", row_number)
        return ranked.filter(col("place") <= count).drop("place")

    def sized(self, table: DataFrame, *columns: str) -> DataFrame:
        """Add a broadcast or sort-merge join hint to a table based on the size of this index.

        The table must be no larger than the named columns of the index, by default its ids and
        elements.
        """
        can_broadcast = self.size.fits(*columns) if columns else self.is_small
        return table.hint("broadcast" if can_broadcast else "merge")

    def lookup(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Run ``skew.lookup`` against a table that is no larger than this index."""
        return skew.lookup(rows, table, key, how, self.is_small)


def build_band_postings(rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``set_id``, the given columns and ``band, band_key`` for each non-null band key."""
    postings = rows.selectExpr(
        "set_id", *columns, "posexplode(bands) AS (band, band_key)"
    )
    return postings.filter("band_key IS NOT NULL")


def prune_singleton_postings(
    postings: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Keep the postings whose band key is duplicated, counting only within ``subset`` if given.

    Most keys are unique, so only key hashes are shuffled. A few false positives may remain.
    """
    postings_to_count = postings if subset is None else subset
    hash_counts = postings_to_count.groupBy(xxhash64("band_key").alias("draw")).count()
    duplicate_hashes = checkpoint(hash_counts.filter("count > 1").select("draw"))
    return skew.apply_bloom_filter(postings, "xxhash64(band_key)", duplicate_hashes)


def as_documents(
    table: DataFrame, id_column: str, text_column: str = "text"
) -> DataFrame:
    """Project a table to ``doc, text``, dropping rows with null text.

    The id may be of any orderable type; it must be unique and not null.
    """
    documents = table.select(id_column, text_column).toDF("doc", "text")
    text_type = documents.schema["text"].dataType
    if not isinstance(text_type, StringType):
        raise TypeError(
            f"column {text_column} must be a string, not {text_type.simpleString()}"
        )
    return documents.filter("text IS NOT NULL")


def build_set_rows(documents: DataFrame, tokens: Column) -> DataFrame:
    """Build index rows from each document's ``tokens``, keeping them in the ``strings`` column."""
    return documents.select("doc", skew.evaluate_once(tokens).alias("strings")).select(
        "doc",
        fingerprint("strings").alias("set_id"),
        expr("CAST(size(strings) AS long) AS size"),
        hash_elements("strings").alias("elements"),
        "strings",
    )


def unordered_pair_count(count_sql: str) -> Column:
    """Return the number of unordered pairs among n items, where n is a SQL expression."""
    return expr(f"{count_sql} * ({count_sql} - 1) div 2")


def document_pair_count() -> Column:
    """Return the number of document pairs a link represents, from ``copies1`` and ``copies2``."""
    self_link_pairs = when(expr("set_id1 = set_id2"), unordered_pair_count("copies1"))
    return self_link_pairs.otherwise(expr("copies1 * copies2"))


def total_pairs(condition: Column | None = None) -> Column:
    """Sum the document pair counts of all links, or of those that satisfy ``condition``."""
    pair_count = "pairs" if condition is None else when(condition, col("pairs"))
    return coalesce(F.sum(pair_count), lit(0))


def with_scores(pairs: DataFrame) -> DataFrame:
    """Add ``shared_count, union_count, similarity`` from the sizes and elements of both sets."""
    intersection_size = skew.evaluate_once(shared_count("elements1", "elements2"))
    return (
        pairs.withColumn("shared_count", intersection_size)
        .selectExpr("*", "size1 + size2 - shared_count AS union_count")
        .withColumn("similarity", jaccard_from_counts("shared_count", "union_count"))
    )


def with_overlap(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Join both sets' columns to each link, suffixed with 1 and 2, and add exact scores."""
    for side in "12":
        links = links.join(skew.suffix_columns(sets, side), "set_id" + side)
    return with_scores(links)


def _select_set_contents(index: SetIndex) -> DataFrame:
    return index.sets("size", "elements").drop("copies")


def score_links(links: DataFrame, index: SetIndex) -> DataFrame:
    """Add ``shared_count``, ``union_count`` and the exact ``similarity`` to the links of an index.

    A set's neighbors are also linked to each other, so no single set skews the join.
    """
    return with_overlap(links, index.sized(_select_set_contents(index))).selectExpr(
        *links.columns, *SCORE_COLUMNS
    )


def score_links_across(links: DataFrame, left: SetIndex, right: SetIndex) -> DataFrame:
    """Score links like ``score_links``, handling the skew that can occur between two indexes."""
    if not (left.is_small and right.is_small):
        links = checkpoint(links)
    joined = links
    for side, index in (("1", left), ("2", right)):
        key = "set_id" + side
        can_broadcast = index.is_small
        linked_index = (
            index
            if can_broadcast
            else SetIndex(
                skew.apply_bloom_filter(index.rows, "set_id", links.select(key))
            )
        )
        contents = skew.suffix_columns(_select_set_contents(linked_index), side)
        if (
            can_broadcast
            or skew.find_hot_keys(links, key, skew.LOOKUP_ROWS) is not None
        ):
            joined = skew.lookup(joined, contents, key, "inner", can_broadcast, links)
        else:
            # Without salting, the join reuses the partitioning from the set aggregation.
            joined = joined.join(contents.hint("merge"), key)
    return with_scores(joined).selectExpr(*links.columns, *SCORE_COLUMNS)


def _with_members(links: DataFrame, index: SetIndex, side: str) -> DataFrame:
    """Join each link to the members of its set on one side, splitting hot sets into blocks."""
    key, doc_column = "set_id" + side, "doc" + side
    members = skew.suffix_columns(index.members(), side)
    if index.hot_sets is None:
        return links.join(index.sized(members, "doc", "set_id"), key)
    hot_sets = index.hot_sets.toDF(key, "blocks")
    salted_members = members.join(hot_sets, key, "left").selectExpr(
        key, doc_column, f"{skew.assign_block_sql('blocks', doc_column)} AS block"
    )
    replicated_links = links.join(hot_sets, key, "left").selectExpr(
        *links.columns, f"{skew.explode_blocks_sql('blocks')} AS block"
    )
    join_keys = [key, "block"]
    if index.size.fits("doc", "set_id"):
        repartitioned = skew.repartition_for_join(
            replicated_links, *replicated_links.columns
        )
        return repartitioned.join(salted_members.hint("broadcast"), join_keys).drop(
            "block"
        )
    return (
        skew.repartition_for_join(replicated_links, *join_keys)
        .join(skew.repartition_for_join(salted_members, *join_keys), join_keys)
        .drop("block")
    )


def expand_across(
    links: DataFrame, left: SetIndex, right: SetIndex, *columns: str
) -> DataFrame:
    """Expand links into pairs: ``doc1`` from ``left``, ``doc2`` from ``right`` and ``columns``."""
    left_expanded = _with_members(links.selectExpr(*LINK_KEYS, *columns), left, "1")
    return _with_members(left_expanded, right, "2").selectExpr("doc1", "doc2", *columns)


def expand_links(links: DataFrame, index: SetIndex, *columns: str) -> DataFrame:
    """Expand the links of one index into document pairs: ``doc1 < doc2`` and ``columns``."""
    left_expanded = _with_members(links.selectExpr(*LINK_KEYS, *columns), index, "1")
    return (
        _with_members(left_expanded, index, "2")
        .filter("set_id1 != set_id2 OR doc1 < doc2")
        .selectExpr(
            "least(doc1, doc2) AS doc1", "greatest(doc1, doc2) AS doc2", *columns
        )
    )
