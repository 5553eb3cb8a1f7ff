"""A persistent index of signatures and scored links, updated incrementally as a corpus changes.

Whether two sets match depends only on those sets, so a link between them never goes stale; it
applies as long as both sets have documents. An update computes signatures only for changed
documents and links only their sets, giving the same result as a full recomputation. Duplicates
share a set and need no link: document pairs are expanded only on demand.
"""

import json
from dataclasses import asdict
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit, struct, when

from textkin import storage
from textkin.operators import banding, matching, skew
from textkin.operators.sets import (
    LINK_KEYS,
    SetIndex,
    as_documents,
    build_band_postings,
    document_pair_count,
    expand_across,
    expand_links,
    prune_singleton_postings,
)
from textkin.settings import MatchSettings
from textkin.sources.batch_log import BatchLog
from textkin.sources.store import DocumentStore

_SELF_LINK = ["set_id AS set_id1", "set_id AS set_id2", "1D AS similarity"]


class MatchResults(NamedTuple):
    """Matched pairs and summary counts.

    ``pairs`` holds ``doc1, doc2, similarity`` with ``doc1 < doc2``. ``counts`` holds
    ``documents, buckets, candidates, matches``.
    """

    pairs: DataFrame
    counts: DataFrame


class PairIndex:
    """An index of document signatures and set links, stored as two logs with matching batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: MatchSettings = MatchSettings(),
        id_type: str = "string",
    ) -> None:
        self.settings = settings
        key_type = "binary" if settings.hash_family == "md5" else "long"
        self.signatures = BatchLog(
            spark,
            f"{path}/signatures",
            f"doc {id_type}, set_id binary, size long, elements array<long>, "
            f"bands array<{key_type}>",
        )
        self.links = BatchLog(
            spark,
            f"{path}/links",
            "set_id1 binary, set_id2 binary, similarity double, band_bits long",
        )
        self._pin_settings(spark, f"{path}/settings.json")

    def _pin_settings(self, spark: SparkSession, path: str) -> None:
        """Save a new index's settings, or reject settings incompatible with stored signatures."""
        config = {
            key: value
            for key, value in asdict(self.settings).items()
            if key != "threshold"
        }
        config["layout"] = "links"
        if not self.signatures.names():
            storage.write_text_file(spark, path, json.dumps(config))
        elif (
            saved_config := json.loads(storage.read_text_file(spark, path))
        ) != config:
            raise ValueError(
                f"this index was built with other settings: {saved_config}"
            )

    def update(self, batch_name: str, documents: DataFrame) -> None:
        """Upsert ``doc, text`` documents as a named batch. Idempotent per batch name."""
        if pending_batch := self._unfinished():
            self._link(pending_batch)
        if batch_name not in self.links.names():
            signatures = banding.compute_signatures(documents, self.settings)
            self.signatures.append(
                batch_name, signatures.sortWithinPartitions("set_id")
            )
            self._link(batch_name)

    def follow(self, store: DocumentStore) -> None:
        """Index all unprocessed batches from the store, oldest first."""
        processed = set(self.links.names())
        pending = takewhile(
            lambda batch: batch.name not in processed, store.log.history()
        )
        for batch in reversed([batch for batch in pending if not batch.is_snapshot]):
            self.update(batch.name, as_documents(store.log.read([batch]), "filename"))

    def _link(self, batch_name: str) -> None:
        """Write links from the sets in the latest signature batch to all current sets."""
        incoming = SetIndex(
            banding.filter_matchable(self.signatures.batch(batch_name), self.settings)
        )
        signatures = banding.filter_matchable(self.signatures.read(), self.settings)
        if len(self.signatures.names()) == 1:
            index = incoming.with_mates()
            collisions = banding.bucket_collisions(incoming)
        elif incoming.is_small:
            candidates = self.signatures.unreplaced(
                banding.prefilter_candidates(signatures, incoming), "doc"
            )
            index = SetIndex.build(candidates.dropDuplicates(["set_id"]))
            collisions = banding.cross_bucket_collisions(incoming, index)
        else:
            index, collisions = self._mates_of_large_batch(
                batch_name, incoming, signatures
            )
        links = matching.score_bucket_pairs(collisions, index)
        self.links.append(
            batch_name, links.select(*LINK_KEYS, "similarity", "band_bits")
        )

    def _mates_of_large_batch(
        self, batch_name: str, incoming: SetIndex, signatures: DataFrame
    ) -> tuple[SetIndex, DataFrame]:
        """Return the candidate sets to score and the bucket collisions for the latest batch.

        Earlier batches are scanned once for their band keys and once for the elements to score.
        Only postings in shared buckets are joined.
        """
        previous = self.signatures.read(self.signatures.live(before=batch_name))
        old_postings = build_band_postings(
            banding.filter_matchable(previous, self.settings), "doc", "batch_no"
        )
        new_postings = build_band_postings(incoming.rows, "doc", "batch_no")
        prefiltered = storage.checkpoint(
            skew.apply_bloom_filter(
                old_postings, "band_key", new_postings.select("band_key")
            )
        )
        in_latest_batch = F.max("batch_no") == self.signatures.live()[-1].number
        # Duplicates have identical elements, so fetch one representative document per set.
        doc_key = "xxhash64(doc, set_id)"
        shared_postings = storage.checkpoint(
            prune_singleton_postings(prefiltered.union(new_postings))
        )
        set_postings = storage.checkpoint(
            self.signatures.unreplaced(shared_postings, "doc")
            .groupBy("set_id", "band", "band_key")
            .agg(
                in_latest_batch.alias("is_fresh"), F.min(expr(doc_key)).alias("holder")
            )
        )
        candidates = skew.apply_bloom_filter(
            signatures, doc_key, set_postings.select("holder")
        ).drop("bands", "batch_no")
        postings = set_postings.drop("holder")
        collisions = skew.skew_join(postings.filter("is_fresh"), postings, "band_key")
        return SetIndex(storage.checkpoint(candidates), part_of=incoming), collisions

    def _unfinished(self) -> str | None:
        """Return the name of an interrupted batch that has signatures but no links, if any."""
        last_names = self.signatures.names()[-1:]
        return last_names[0] if last_names != self.links.names()[-1:] else None

    def _rows(self, before: str | None = None) -> DataFrame:
        signatures = self.signatures.latest("doc", self.signatures.live(before))
        return banding.filter_matchable(signatures, self.settings)

    def _matches(self, links: DataFrame) -> DataFrame:
        return links.filter(col("similarity") >= self.settings.threshold)

    def index(self) -> SetIndex:
        """Return the signature index of the current documents."""
        return SetIndex(self._rows(before=self._unfinished()))

    def results(self) -> MatchResults:
        """Compute matches and counts for the current documents in one pass over the links."""
        signature_index = self.index()
        members = SetIndex.build(signature_index.members())
        copy_counts = members.count_copies()
        members.measure()
        is_small = members.size.is_small
        # Deduplicate links, which are appended again whenever one of their sets is reindexed.
        cross_links = (
            self.links.read().groupBy(*LINK_KEYS).max("similarity", "band_bits")
        )
        cross_links = cross_links.toDF(*LINK_KEYS, "similarity", "band_bits")
        cross_links = cross_links if is_small else storage.checkpoint(cross_links)
        self_links = copy_counts.filter("copies > 1").selectExpr(
            *_SELF_LINK, "0L", "copies", "copies"
        )
        links = skew.lookup_both_sides(
            cross_links, copy_counts, "set_id", "inner", is_small
        ).union(self_links)
        links = storage.checkpoint(links.withColumn("pairs", document_pair_count()))
        # Fall back to the signatures if the bands exceed the 64-bit mask or a link has no mask.
        if self.settings.bands > 64 or not links.filter("band_bits IS NULL").isEmpty():
            bucket_count = matching.count_buckets(signature_index)
        else:
            bucket_count = self._buckets_by_links(copy_counts, links)
        return MatchResults(
            expand_links(self._matches(links), members, "similarity"),
            matching.compute_run_counts(
                members, links, self.settings.threshold, bucket_count
            ),
        )

    def _buckets_by_links(self, sets: DataFrame, links: DataFrame) -> DataFrame:
        """Count one bucket per set and band, minus those shared with a set that has a lower ID."""
        per_set = sets.select(lit(self.settings.bands).alias("buckets"))
        shared = (
            links.groupBy("set_id2")
            .agg(-bit_count(bit_or("band_bits")))
            .drop("set_id2")
        )
        return per_set.union(shared).selectExpr("coalesce(sum(buckets), 0) AS buckets")

    def changes(self, batch_name: str) -> DataFrame:
        """Return the latest batch's diff: ``doc1, doc2, change, old_similarity, new_similarity``.

        Only pairs involving a document whose set changed are expanded, both before and after the
        batch.
        """
        previous_batches = self.signatures.live(before=batch_name)
        incoming = self.signatures.batch(batch_name)
        previous = self.signatures.read(previous_batches)
        moves = storage.checkpoint(self._moves(previous, incoming))
        links = self._matches(self.links.read()).selectExpr(
            "stack(2, set_id1, set_id2, set_id2, set_id1) AS (set_id1, set_id2)",
            "similarity",
        )
        links = skew.apply_bloom_filter(links, "set_id1", moves.select("set_id"))
        links = storage.checkpoint(
            links.union(moves.selectExpr(*_SELF_LINK).distinct())
        )
        members = banding.filter_matchable(previous, self.settings).select(
            "doc", "set_id", "batch_no"
        )
        neighbors = skew.apply_bloom_filter(members, "set_id", links.select("set_id2"))
        neighbors = self.signatures.unreplaced(neighbors, "doc", previous_batches).drop(
            "batch_no"
        )
        unchanged = neighbors.join(moves.select("doc"), "doc", "left_anti").withColumn(
            "move", lit(0)
        )
        affected = moves.union(unchanged).select(
            struct("doc", "move").alias("doc"), "set_id"
        )
        affected_index = SetIndex(storage.checkpoint(affected))
        affected_index.measure()

        old = col("old_similarity")
        new = col("new_similarity")
        change = (
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("rescored")
        )
        return (
            expand_across(links, affected_index, affected_index, "similarity")
            .filter("doc1.move != 0 AND doc1.doc != doc2.doc")
            .selectExpr(
                "least(doc1.doc, doc2.doc) AS doc1",
                "greatest(doc1.doc, doc2.doc) AS doc2",
                "if(doc1.move + doc2.move < 0, similarity, NULL) AS was",
                "if(doc1.move + doc2.move > 0, similarity, NULL) AS now",
            )
            .groupBy("doc1", "doc2")
            .agg(
                F.max("was").alias("old_similarity"),
                F.max("now").alias("new_similarity"),
            )
            .filter(~old.eqNullSafe(new))
            .select("doc1", "doc2", change.alias("change"), old, new)
        )

    def _moves(self, before: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return membership deltas as ``doc, set_id, move``: -1 for the old set, 1 for the new."""
        # All earlier versions of each document are fetched, so a window can find the latest one.
        versions = skew.semi_join(
            before.drop("elements", "bands"), incoming.select("doc")
        )
        latest_batch_no = F.max("batch_no").over(Window.partitionBy("doc"))
        old_rows = versions.withColumn("newest", latest_batch_no).filter(
            "batch_no = newest"
        )
        old_rows, new_rows = (
            banding.filter_matchable(df, self.settings) for df in (old_rows, incoming)
        )
        return (
            old_rows.selectExpr("doc", "set_id", "-1 AS move")
            .union(new_rows.selectExpr("doc", "set_id", "1 AS move"))
            .groupBy("doc", "set_id")
            .agg(F.sum("move").alias("move"))
            .filter("move != 0")
        )

    def tidy(self, max_batches: int = 100) -> None:
        """Compact a log's small, recent batches into one if it has more than ``max_batches``.

        Compaction drops superseded documents and links to sets that no longer have any documents.
        """
        if self._unfinished():
            return
        if batches := self.links.worth_folding(max_batches):
            links = self.links.read(batches).drop("batch_no").distinct()
            live_sets = self._rows().select("set_id").distinct()
            self.links.snapshot(
                skew.lookup_both_sides(links, live_sets, "set_id", "inner"), batches
            )
        if batches := self.signatures.worth_folding(max_batches):
            signatures = self.signatures.latest("doc", batches)
            self.signatures.snapshot(signatures.sortWithinPartitions("set_id"), batches)
