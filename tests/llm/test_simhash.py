"""Tests for SimHash fingerprints, bit-sliced comparisons and grouping against brute force."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    brute_force_components,
    random_text,
    simhash,
    table,
)
from tests.support.scale import force_large_data_paths
from textkin.llm import bit_planes
from textkin.llm import simhash as operator


def generate_near_duplicates():
    """Generate chains of texts with one word replaced per step, plus many exact duplicates."""
    rng = random.Random(1)
    texts = ["Same\tWORDS  here"] * 30 + ["same words here"]
    for _ in range(3):
        words = random_text(rng, 500).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = random_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30])
def test_bit_sliced_hamming_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bit_planes, "CHUNK_COMPARISONS", 50)
    rng, values = random.Random(radius), [2**64 - 1]
    for _ in range(299):
        values.append(
            rng.choice(values[-9:]) ^ 1 << rng.randrange(64) ^ rng.randrange(2)
        )
    values += values[:5]
    starts = np.array([rng.randrange(len(values)) for _ in values])
    stops = np.array([rng.randrange(len(values) + 1) for _ in values])
    pair_batches = bit_planes.close_pairs(
        np.array(values, np.uint64), starts, stops, radius
    )
    assert to_multiset(
        pair for batch in pair_batches for pair in zip(*batch)
    ) == to_multiset(
        (i, j)
        for i, value in enumerate(values)
        for j in range(starts[i], stops[i])
        if (value ^ values[j]).bit_count() <= radius
    )


@pytest.mark.parametrize("length, radius, is_crowded", [(3, 2, False), (2, 3, True)])
def test_groups_match_connected_components(
    spark, monkeypatch, length, radius, is_crowded
):
    if is_crowded:
        force_large_data_paths(monkeypatch)
        monkeypatch.setattr(operator, "TILE_ROWS", 2)
    rows = generate_near_duplicates() + EDGE_CASE_ROWS
    fingerprints = [simhash(text, length) for _, text in rows]
    components = brute_force_components(fingerprints, radius)
    assert len(set(components.values())) < len(components) - 20

    def get_min_doc_id(value):
        ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if components[other] == components[value]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    actual = operator.simhash_groups(table(spark, rows), length, radius).collect()
    assert to_multiset(
        (doc_id, value % 2**64, min_id) for doc_id, value, min_id in actual
    ) == to_multiset(
        (doc_id, value, get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    )


def test_keeps_one_row_per_group(spark):
    docs_df = table(spark, [*EDGE_CASE_ROWS, (None, "ONE id"), (5, "With two  texts")])
    deduped_df = operator.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id").collect()) == to_multiset(
        [doc_id] for doc_id in (5, 9001, None, 9004, 9005, 9006, 9007, 9008, 9009)
    )


def test_deduplication_shuffles_only_duplicate_rows(spark, monkeypatch, either_size):
    rng = random.Random(2)
    rows = [(doc_id, random_text(rng, 30)) for doc_id in range(200)]
    docs_df = table(spark, rows + rows[:1] * 2)
    shuffled_counts = []
    original_drop_duplicates = type(docs_df).dropDuplicates

    def spy_drop_duplicates(df, subset):
        shuffled_counts.append(df.count())
        return original_drop_duplicates(df, subset)

    monkeypatch.setattr(type(docs_df), "dropDuplicates", spy_drop_duplicates)
    deduped_df = operator.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        rows
    )
    assert shuffled_counts == [3]


def test_empty_input_returns_no_groups(spark):
    assert operator.simhash_groups(table(spark, [])).collect() == []
