"""Tests for the conditional random field, using exhaustive label enumeration and held-out texts."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_labels_df,
    random_text,
    table,
)
from textkin.llm.quality import fit_quality, forward_backward


def good_line(rng):
    return random_text(rng, rng.randint(6, 30)).capitalize() + "."


def bad_line(rng):
    words = random_text(rng, rng.randint(6, 30)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 20)]
    )


def generate_labelled_texts(seed, n_docs):
    rng = random.Random(seed)
    line_fns = [bad_line if doc_id % 3 == 0 else good_line for doc_id in range(n_docs)]
    texts = ["\n".join(fn(rng) for _ in range(rng.randint(1, 6))) for fn in line_fns]
    return list(enumerate(texts)), [
        (n, int(fn is good_line)) for n, fn in enumerate(line_fns)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_texts(1, 150)
    labels += [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 1),
        (9004, 1),
        (777_777, 0),
        (9003, 5),
    ]
    return fit_quality(
        table(spark, texts + EDGE_CASE_ROWS),
        create_labels_df(spark, labels),
        max_lines=400,
    )


@pytest.mark.parametrize("lines", [1, 2, 5, 8])
def test_marginals_match_brute_force(lines):
    rng = np.random.default_rng(lines)
    log_odds = rng.normal(0, 3, lines)
    costs = rng.choice([0, -1, 2.5], lines)
    costs[0] = 0
    label_sequences = np.array(list(product([0, 1], repeat=lines)))
    transitions = np.abs(np.diff(label_sequences))
    weights = np.exp(label_sequences @ log_odds - transitions @ costs[1:])

    label_marginals, transition_marginals, log_z = forward_backward(log_odds, costs)
    assert label_marginals == pytest.approx(weights @ label_sequences / weights.sum())
    assert transition_marginals[1:] == pytest.approx(
        weights @ transitions / weights.sum()
    )
    assert log_z == pytest.approx(np.log(weights.sum()))


def test_long_chains_with_extreme_log_odds_are_numerically_stable():
    marginals, _, log_z = forward_backward(
        np.tile([900.0, -900.0], 50_000), np.full(100_000, 20.0)
    )
    assert marginals == pytest.approx(np.tile([1, 0], 50_000)) and np.isfinite(log_z)


def test_classifies_held_out_texts(spark, model):
    texts, labels = generate_labelled_texts(2, 90)
    scores = dict(model.score(table(spark, texts)).select("doc_id", "score").collect())
    assert [(doc_id, int(scores[doc_id] >= 0.5)) for doc_id, _ in labels] == labels


def test_low_quality_lines_reduce_score_in_proportion_to_length(spark, model):
    rng = random.Random(3)
    lines = [fn(rng) for fn in [good_line] * 6 + [bad_line] * 8 + [good_line] * 6]
    [row] = model.score(table(spark, [(1, "\n".join(lines))])).collect()
    assert (
        min(row.line_scores[:5] + row.line_scores[15:])
        > 0.5
        > max(row.line_scores[7:13])
    )
    lengths = [len(line) + 1 for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_all_edge_case_rows(spark, model):
    rows = model.score(table(spark, EDGE_CASE_ROWS)).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert to_multiset(
        (row.doc_id, len(row.line_scores)) for row in rows
    ) == to_multiset(
        (doc_id, (text or "").count("\n") + 1) for doc_id, text in EDGE_CASE_ROWS
    )


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality(table(spark, []), create_labels_df(spark, []))
    assert model.score(table(spark, [])).collect() == []
    assert model.score(table(spark, [(1, "a\nb")])).first().score == 0.5
