"""Score an explicit list of ``doc1, doc2`` pairs, such as those selected for human labelling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from textkin.functions import minhash
from textkin.operators import banding, skew
from textkin.operators.sets import SCORE_COLUMNS, with_scores
from textkin.settings import MatchSettings
from textkin.storage import checkpoint


def _build_referenced_shingle_sets(
    pairs: DataFrame, documents: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Build shingle sets for only the documents referenced in ``pairs``."""
    referenced_docs = pairs.select(
        explode(array("doc1", "doc2")).alias("doc")
    ).distinct()
    return banding.shingle_rows(
        documents.join(referenced_docs, "doc", "left_semi"), settings
    )


def _join_and_score(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    sets = checkpoint(sets)
    return with_scores(
        skew.lookup_both_sides(pairs, sets, "doc", small=skew.measure(sets).is_small)
    )


def score_pairs(
    pairs: DataFrame, documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``shared_count, union_count, similarity``, all null if either document is missing."""
    sets = _build_referenced_shingle_sets(pairs, documents, settings).select(
        "doc", "size", "elements"
    )
    return _join_and_score(pairs, sets).select(*pairs.columns, *SCORE_COLUMNS)


def estimate_pair_similarity(
    pairs: DataFrame, documents: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add the MinHash ``equal_values`` count and ``estimate``, plus the exact ``similarity``."""
    signature = minhash.md5_signature("strings", settings.num_hashes)
    sets = _build_referenced_shingle_sets(pairs, documents, settings).select(
        "doc", "size", "elements", signature.alias("signature")
    )
    equal_count = minhash.count_equal_positions("signature1", "signature2")
    return (
        _join_and_score(pairs, sets)
        .withColumn("equal_values", equal_count)
        .withColumn("estimate", col("equal_values") / settings.num_hashes)
        .select(*pairs.columns, "equal_values", "estimate", "similarity")
    )
