"""Locality-sensitive hashing: compute MinHash signatures, then link sets that share a band key."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from textkin.functions import minhash
from textkin.functions.text import text_shingles
from textkin.operators import skew
from textkin.operators.sets import (
    LINK_KEYS,
    SetIndex,
    document_pair_count,
    build_set_rows,
)
from textkin.settings import MatchSettings
from textkin.storage import checkpoint


def filter_matchable(rows: DataFrame, settings: MatchSettings) -> DataFrame:
    """Drop index rows with empty sets, unless ``settings.match_empty`` is enabled."""
    return rows if settings.match_empty else rows.filter("size > 0")


def shingle_rows(
    documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Build index rows from the documents' shingle sets, keeping the raw shingles in ``strings``."""
    shingles = text_shingles("text", settings.shingle_size, settings.alphabet)
    return filter_matchable(
        build_set_rows(skew.repartition_wide_rows(documents, "doc"), shingles), settings
    )


def _band_keys(settings: MatchSettings) -> Column:
    num_bands = settings.bands
    rows_per_band = settings.rows
    if settings.hash_family == "fast":
        return minhash.fast_band_keys(
            "elements", num_bands, rows_per_band, settings.seed
        )
    signature = minhash.md5_signature("strings", num_bands * rows_per_band)
    return minhash.band_keys(
        signature, num_bands * rows_per_band, num_bands, rows_per_band
    )


def compute_signatures(
    documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Compute ``doc, set_id, size, elements, bands`` for every document from its text alone."""
    rows = shingle_rows(documents, replace(settings, match_empty=True))
    return rows.withColumn("bands", _band_keys(settings)).drop("strings")


def build_index(
    documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> SetIndex:
    """Compute the signatures once and build an index for all downstream steps to reuse."""
    return SetIndex.build(
        filter_matchable(compute_signatures(documents, settings), settings)
    )


def band_rows(signatures: DataFrame) -> DataFrame:
    """Explode signatures into ``doc, set_id, band, band_key``, one row per document and band."""
    return signatures.selectExpr(
        "doc", "set_id", "posexplode_outer(bands) AS (band, band_key)"
    )


def bucket_collisions(index: SetIndex) -> DataFrame:
    """Return a link for each bucket that two sets share, with the bucket's band as ``band1``."""
    hot_keys = index.measure_during(lambda: index.hot_buckets)
    collisions = skew.skew_self_join(
        index.shared_postings, "band_key", "set_id", hot_keys
    )
    return collisions.withColumn("pairs", document_pair_count()).filter("pairs > 0")


def candidate_links(index: SetIndex) -> DataFrame:
    """Return links between sets that share a band key, with their ``shared_bands`` count.

    Only ids and keys are shuffled; the elements are fetched later, for the candidates only.
    """
    shared_bands = expr("CAST(count(*) AS int) AS shared_bands")
    return bucket_collisions(index).groupBy(*LINK_KEYS, "pairs").agg(shared_bands)


def cross_bucket_collisions(left: SetIndex, right: SetIndex) -> DataFrame:
    """Return a link for each bucket shared by a set in ``left`` and a set in ``right``."""
    left_postings = left.postings()
    right_postings = right.postings()
    return right.measure_during(
        lambda: skew.skew_join(left_postings, right_postings, "band_key")
    )


def prefilter_candidates(signatures: DataFrame, probes: SetIndex) -> DataFrame:
    """Drop the rows of ``signatures`` that can be ruled out as candidates for ``probes``.

    The probes' band keys are broadcast, as a Bloom filter if the batch is large. This avoids
    shuffling a large index: its keys are scanned, and the sets with a matching key are fetched.
    """
    probe_keys = probes.rows.selectExpr("explode(bands) AS band_key")
    postings = signatures.selectExpr("set_id", "explode(bands) AS band_key")
    if not probes.size.fits("bands"):
        matches = (
            skew.apply_bloom_filter(postings, "band_key", probe_keys)
            .select("set_id")
            .distinct()
        )
        return skew.apply_bloom_filter(signatures, "set_id", checkpoint(matches))
    matches = postings.join(probe_keys.hint("broadcast"), "band_key", "left_semi")
    return skew.semi_join(signatures, checkpoint(matches.select("set_id").distinct()))
