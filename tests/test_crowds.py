"""Tests for large clusters of near-duplicates. All texts are synthetic."""

import pytest

from tests.support.awkward_rows import near_duplicate_chain, random_text
from tests.test_growth import NUM_TEXTS, shuffling_in_all
from textkin.operators import crowds, overlap, skew

SCHEMA = "doc long, source string, text string"


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def compute_source_overlaps(session, rows):
    overlaps = overlap.compute_source_overlap(
        session.createDataFrame(rows, SCHEMA)
    ).collect()
    return {row[:4]: row.avg_similarity for row in overlaps}


def test_large_cluster_is_scored_without_shuffling_a_set_per_pair(session):
    shared_text, num_docs = random_text(1, 400), 200
    rows = [
        (i, "web", f"{shared_text} {random_text(2 + i, 2)}") for i in range(num_docs)
    ]
    with shuffling_in_all(session, num_docs * 25_000 / NUM_TEXTS):
        actual = compute_source_overlaps(session, rows)
    assert list(actual) == [("web", "web", num_docs * (num_docs - 1) // 2, num_docs)]


def test_tiled_scoring_matches_pairwise_on_null_duplicate_and_blank_rows(
    spark, session, monkeypatch
):
    texts = [
        *near_duplicate_chain(1, 12, step=1),
        *near_duplicate_chain(1, 3, step=1),
        random_text(2),
        random_text(2),
        "",
        " ",
        None,
    ]
    rows = [(i, ["a", "b", ""][i % 3], text) for i, text in enumerate(texts)]
    rows += [rows[0], (None, "a", texts[1]), (99, None, texts[2])]
    expected = compute_source_overlaps(spark, rows)
    monkeypatch.setattr(crowds, "MAX_LINKED_SETS", 3)
    monkeypatch.setattr(skew, "TILE_ROWS", 5)
    assert compute_source_overlaps(session, rows) == pytest.approx(expected) != {}
