"""Check that invalid parameters are rejected before any processing starts."""

import pytest

from textkin import MatchSettings, WordSetSettings, as_documents
from textkin.functions import minhash, text
from textkin.operators.word_sets import recommend_rows_per_band, bands_needed


@pytest.mark.parametrize(
    "wrong",
    [
        {"shingle_size": 0},
        {"num_hashes": 0},
        {"bands": 0},
        {"rows": -1},
        {"rows": 2.5},
        {"bands": 11},
        {"threshold": 1.5},
        {"threshold": float("nan")},
        {"alphabet": "runic"},
        {"hash_family": "crc"},
    ],
)
def test_match_settings_are_validated(wrong):
    with pytest.raises(ValueError):
        MatchSettings(**wrong)


@pytest.mark.parametrize(
    "wrong", [{"tables": 0}, {"above": 1.0}, {"rows": 0}, {"above": 0.0, "rows": 2}]
)
def test_word_set_settings_are_validated(wrong):
    with pytest.raises(ValueError):
        WordSetSettings(**wrong)


@pytest.mark.parametrize(
    "build",
    [
        lambda: text.shingles("tokens", 0),
        lambda: minhash.md5_signature("shingles", 0),
        lambda: minhash.band_keys("signature", 5, 2, 3),
        lambda: minhash.band_keys("signature", 5, 0, 1),
    ],
)
def test_column_expressions_validate_parameters(build):
    with pytest.raises(ValueError):
        build()


def test_text_column_must_be_string(spark):
    with pytest.raises(TypeError, match="body must be a string"):
        as_documents(spark.sql("SELECT 1 AS id, array('a') AS body"), "id", "body")


@pytest.mark.parametrize("rows", range(1, 6))
@pytest.mark.parametrize(("above", "tables"), [(0.2, 5), (0.2, 3), (0.4, 3), (0.9, 1)])
def test_more_rows_per_band_preserves_recall_above_threshold(above, tables, rows):
    bands = bands_needed(WordSetSettings(above, tables), rows)
    for step in range(101):
        score = above + (1 - above) * step / 100
        assert (1 - score**rows) ** bands <= (1 - score) ** tables


def test_recommended_rows_per_band_grows_with_corpus_size():
    rows_per_band = [
        recommend_rows_per_band(WordSetSettings(), 10**power)
        for power in (1, 4, 5, 7, 10)
    ]
    assert rows_per_band == [2, 2, 3, 4, 5]
