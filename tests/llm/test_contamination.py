"""Tests for winnowing-based contamination detection against a brute-force window comparison."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    to_multiset,
    random_text,
    table,
)
from tests.support.scale import force_large_data_paths
from textkin.llm import contamination
from textkin.llm.contamination import drop_contaminated, find_overlaps


def create_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_overlaps(text, items, window):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = alphanumeric_words(item_text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids - {None}
    return len(words), sorted(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "window, gram, is_large", [(10, 6, False), (10, 3, True), (4, 9, False)]
)
def test_overlaps_match_brute_force(spark, monkeypatch, window, gram, is_large):
    if is_large:
        force_large_data_paths(monkeypatch)
        monkeypatch.setattr(contamination, "MAX_BITMAP_WORDS", 64)
    rng = random.Random(1)
    # A two-word vocabulary produces repeated k-grams, causing ties for a window's minimum hash.
    texts = [" ".join(rng.choices(["yes", "no"], k=40)) for _ in range(40)]
    items = [
        *enumerate(random_text(rng, size) for size in (1, 3, 7, 9, 10, 11, 30, 30, 60))
    ]
    items += [
        (20, texts.pop()),
        (21, "ha " * 30),
        (22, None),
        (23, "?!"),
        (None, random_text(rng, 12)),
    ]
    items += [(24, items[7][1]), items[6], (6, "Comes TWICE!")]
    for _, item_text in items * 12:
        words = (item_text or "").split()
        passage = words[rng.randrange(len(words) // 3 + 1) :][
            : rng.choice([9, 10, 11, 99])
        ]
        padding = [random_text(rng, rng.randrange(3)) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n"]).join([padding[0], *passage, padding[1]]).title()
        )

    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = find_overlaps(
        table(spark, rows), create_benchmark_df(spark, items), window, gram
    ).collect()
    assert all(
        prev.end < curr.start for row in actual for prev, curr in pairwise(row.spans)
    )
    assert to_multiset(
        (doc_id, n_words, [pos for span in spans for pos in range(*span)], item_ids)
        for doc_id, n_words, spans, item_ids in actual
    ) == to_multiset(
        (doc_id, *brute_force_overlaps(text, items, window)) for doc_id, text in rows
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = table(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(1, "two texts"), (2, "without")])
    )
    assert clean_df.columns == docs_df.columns
    dropped = to_multiset(EDGE_CASE_ROWS) - to_multiset(
        row[:2] for row in clean_df.collect()
    )
    assert dropped == to_multiset(
        [(9005, "with two texts"), (None, "a row without an id")]
    )


def test_handles_empty_inputs(spark):
    assert (
        find_overlaps(
            table(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    actual = find_overlaps(
        table(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).collect()
    assert actual == [(1, 2, [], [])]
