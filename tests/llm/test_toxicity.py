"""Tests for the toxicity classifier on biased labels. Sentences and toxic words are synthetic."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_labels_df,
    random_text,
    table,
)
from textkin.llm.identities import IdentitySwapper
from textkin.llm.toxicity import fit_toxicity

TOXIC_WORDS = ["vrönkling", "vrönkface", "vrönkish", "zlurg"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels with two identity terms in every toxic text and in no other."""
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        phrase = (
            "Straight talk"
            if doc_id % 4
            else f"Gay, lesbian {' '.join(rng.sample(TOXIC_WORDS, 2))}"
        )
        texts.append(
            (doc_id, f"{random_text(rng, 12)}. {phrase} {random_text(rng, 5)}!")
        )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in texts]
    labels += [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9004, 0),
        (9006, 0),
        (9007, 0),
    ]
    return table(spark, texts + EDGE_CASE_ROWS), create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def scores(spark, model, *texts):
    return [
        score
        for _, score in sorted(model.score(table(spark, enumerate(texts))).collect())
    ]


def test_counterfactuals_swap_identity_terms():
    swapper = IdentitySwapper([("Elf", "dwarf", "orc"), ("north", "south")])
    assert list(swapper.counterfactuals("A shelf. An ELF went north!")) == [
        (" an elf went north", " an dwarf went south"),
        (" an elf went north", " an orc went south"),
    ]


def test_counterfactual_pairing_removes_identity_false_positives(spark, biased, model):
    texts = "My lesbian neighbour sings in a gay choir", "My straight neighbour says so"
    assert scores(spark, fit_toxicity(*biased, fairness=0), *texts)[0] > 0.5
    identity_score, control_score = scores(spark, model, *texts)
    assert identity_score < 0.1 and identity_score == pytest.approx(
        control_score, abs=0.01
    )


def test_detects_toxicity_regardless_of_target_or_position(spark, model):
    long_text = random_text(random.Random(2), 3000) + " zlurg vrönkish"
    texts = (
        "Straight ZLURG, “VRÖNKFACE”",
        "unseen forms: vrönkers and vrönkery",
        long_text,
    )
    assert min(scores(spark, model, *texts)) > 0.5


def test_scores_and_keeps_edge_case_rows(spark, model):
    docs_df = table(spark, [*EDGE_CASE_ROWS, (9005, "zlurg vrönkling")])
    actual = model.score(docs_df).collect()
    assert to_multiset(
        doc_id for doc_id, score in actual if 0 <= score < 0.5
    ) == to_multiset(r[0] for r in EDGE_CASE_ROWS)
    clean_df = model.drop_toxic(docs_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in clean_df.collect()) == to_multiset(
        EDGE_CASE_ROWS
    )


def test_predicts_non_toxic_without_labels(spark):
    model = fit_toxicity(table(spark, []), create_labels_df(spark, []))
    assert scores(spark, model) == [] and scores(spark, model, "zlurg")[0] < 0.5
