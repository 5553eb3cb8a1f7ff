"""Tests for licence phrase matching against a brute-force search, and for licence expressions."""

import random

import pytest

from tests.llm.support import EDGE_CASE_ROWS, alphanumeric_words, to_multiset, table
from textkin.llm.license_expressions import (
    RESTRICTION_SCORES,
    evaluate,
    tokenize_expression,
    to_postfix,
)
from textkin.llm.licenses import PHRASES, scan_licenses


def terms(expression):
    return evaluate(to_postfix(list(tokenize_expression(expression))))


@pytest.mark.parametrize(
    "expression, labels, as_restrictive_as",
    [
        ("MIT", "mit", "mit"),
        ("MIT OR GPL-3.0-or-later */", "gpl mit", "mit"),
        ("MIT and GPL-2.0+. More prose follows", "gpl mit", "gpl"),
        ("MIT OR Apache-2.0 AND AGPL-3.0-only", "agpl apache mit", "mit"),
        ("(MIT OR Apache-2.0) AND AGPL-3.0-only", "agpl apache mit", "agpl"),
        ("BSD-3-Clause AND GPL-2.0 WITH Classpath-exception-2.0", "bsd gpl", "mpl"),
        ("((CC-BY-NC-SA-4.0)) OR LicenseRef-Own", "cc-by-nc unknown", "cc-by-nc"),
        ("Mittens-1.0", "unknown", "unknown"),
    ],
)
def test_expressions_follow_operator_precedence(expression, labels, as_restrictive_as):
    assert terms(expression) == (
        set(labels.split()),
        RESTRICTION_SCORES[as_restrictive_as],
    )


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert terms("(" * 5000 + "MIT" + ")" * 5000) == terms("MIT")


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "AND MIT", "(MIT", "MIT)", "()", "(MIT OR ISC) WITH x"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        terms(expression)


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(1)
    parts = "CC BY nc MIT License Apache licensed émit GNU-General\nPublic 日本 (cc_by)".split(
        " "
    )
    texts = [
        rng.choice([" ", ", "]).join(rng.choices(parts, k=n % 30)) for n in range(200)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    def brute_force_scan(text):
        words = alphanumeric_words(text)
        matches = [
            (start, phrase)
            for phrase, phrase_words in zip(PHRASES, map(str.split, PHRASES))
            for start, word in enumerate(words)
            if word == phrase_words[0]
            and words[start : start + len(phrase_words)] == phrase_words
        ]
        labels = sorted({PHRASES[phrase] for _, phrase in matches})
        return (
            len(words),
            sorted(matches),
            labels,
            max(map(RESTRICTION_SCORES.get, labels), default=0),
        )

    actual = scan_licenses(table(spark, rows)).collect()
    assert to_multiset(
        (doc_id, n_words, [notice[:2] for notice in notices], labels, score)
        for doc_id, n_words, notices, labels, score in actual
    ) == to_multiset((doc_id, *brute_force_scan(text)) for doc_id, text in rows)


def test_parses_tags_to_end_of_expression(spark):
    cases = {
        "é\n// SPDX-License-Identifier: (MIT OR GPL-2.0)\nOR AGPL-3.0": (
            ["gpl", "mit"],
            0.2,
        ),
        "(spdx-license-identifier: ISC) License-Expression: MPL-2.0": (
            ["isc", "mpl"],
            0.5,
        ),
        "SPDX-License-Identifier: MIT AND": (["unknown"], 0.95),
        "SPDX-License-Identifier:": (["unknown"], 0.95),
        "A license expression is no tag": ([], 0.0),
    }
    actual = sorted(scan_licenses(table(spark, enumerate(cases))).collect())
    assert [(row.labels, row.score) for row in actual] == list(cases.values())


def test_empty_input_returns_no_notices(spark):
    assert scan_licenses(table(spark, [])).collect() == []
