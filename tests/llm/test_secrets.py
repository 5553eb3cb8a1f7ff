"""Tests for secret scanning against a Python regex reference, and for scan result caching.

All credentials in this file are synthetic test data.
"""

import random

import pyarrow as pa

from tests.llm.support import EDGE_CASE_ROWS, to_multiset, find_base_secrets, table
from textkin import storage
from textkin.llm.secrets import BASE_RULES, SecretRule, CachedSecretScanner

HEX = "0123456789abcdef"
AWS_ACCESS_KEY = "AKIA" + "X" * 14


def versions(spark, rows):
    return table(spark, rows, path=pa.string(), revision=pa.int32(), text=pa.string())


def test_findings_match_reference_regexes(spark, either_size):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_KEY",
        "paſſwd",
        "secret",
        '" = "',
        "=",
        ": ",
        " ",
        "😀",
        "short",
        "AKIA",
    ]
    parts += [
        HEX,
        HEX[:15],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:-1],
        "\n",
        "password=",
        "apikey:'",
    ]
    texts = ["".join(rng.choices(parts, k=n % 25)) for n in range(300)]
    texts += ["token=secret = long_enough_value", f"é{HEX} " * 20_000, *[HEX] * 30]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = (
        CachedSecretScanner(spark, rules=BASE_RULES).scan(table(spark, rows)).collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_base_secrets(text)) for doc_id, text in rows
    )


def test_scans_only_uncached_blobs_and_rule_versions(spark, tmp_path, either_size):
    key_cols = ("path", "revision")
    cache_dir = str(tmp_path)
    history = [("a", 1, HEX), ("a", 2, "mended"), ("copy", 1, HEX), (None, None, HEX)]
    hex_rule = BASE_RULES[2]
    access_rule = BASE_RULES[1]
    long_hex_rule = SecretRule("hex", "[0-9a-f]{17,}")

    def scan(rows, *rules):
        scanner = CachedSecretScanner(spark, cache_dir, rules)
        entries_before = to_multiset(scanner.entries().select("rules").collect())
        actual = (
            scanner.scan(versions(spark, rows), key_cols)
            .filter("size(findings) > 0")
            .collect()
        )
        return (
            to_multiset(actual),
            to_multiset(scanner.entries().select("rules").collect()) - entries_before,
        )

    expected = to_multiset(
        (*row[:2], [("hex", 0, 16)]) for row in history if row[2] == HEX
    )
    assert scan(history, access_rule, hex_rule) == (
        expected,
        to_multiset([[[access_rule.version, hex_rule.version]]] * 2),
    )
    assert scan(history, access_rule, hex_rule) == (expected, to_multiset([]))

    history.append(("b", 1, AWS_ACCESS_KEY))
    assert scan(history, access_rule, long_hex_rule) == (
        to_multiset([("b", 1, [("access", 0, 18)])]),
        to_multiset(
            [[[long_hex_rule.version]]] * 2
            + [[[access_rule.version, long_hex_rule.version]]]
        ),
    )


def test_redaction_masks_all_spans_and_preserves_other_text(spark, either_size):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f'ü token = "{HEX}zz" ü {AWS_ACCESS_KEY}{HEX}': 'ü [SECRET]" ü [SECRET]',
        HEX: "[SECRET]",
        f"{private_key}\nghp_{'X' * 36} db://user:madeup@host": "[SECRET]\n[SECRET] db[SECRET]host",
        "a eyJXXXXXXXX.eyJYYYYYYYY.ZZZZZZZZ b": "a [SECRET] b",
    }
    docs_df = table(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    redacted_df = CachedSecretScanner(spark).redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert to_multiset(row[:2] for row in redacted_df.collect()) == to_multiset(
        [*enumerate(cases.values()), *EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_findings(spark):
    assert CachedSecretScanner(spark).scan(table(spark, [])).collect() == []


def test_incremental_scan_materializes_only_relevant_cache_entries(spark, monkeypatch):
    history = [(doc_id, f"key {doc_id:016x}") for doc_id in range(500)]
    scanner = CachedSecretScanner(spark)
    scanner.scan(table(spark, history))
    materialized_dfs = []
    original_stored = storage.stored

    def spy_stored(df):
        materialized_dfs.append(original_stored(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(storage, "stored", spy_stored)
    findings_df = scanner.scan(table(spark, [history[7], (500, "f" * 20)]))
    assert to_multiset(findings_df.collect()) == to_multiset(
        [(7, [("hex", 4, 20)]), (500, [("hex", 0, 20)])]
    )
    assert scanner.entries().count() == len(history) + 1
    assert max(df.count() for df in materialized_dfs) == 2
