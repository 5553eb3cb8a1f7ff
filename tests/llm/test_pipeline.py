"""Tests that each corpus pipeline stage affects its target rows and leaves the rest unchanged."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, length

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, random_text, table
from textkin.llm.inputs import load_piece_model
from textkin.storage import stored

_RNG = random.Random(1)
CLEAN = {doc_id: random_text(_RNG, 60) for doc_id in range(100)}
BENCHMARK_ITEM = random_text(_RNG, 25)

# The toxic words and the password are synthetic test data.
TOXIC = {doc_id: f"{random_text(_RNG, 60)} zlurg vrönk" for doc_id in range(100, 130)}
INJECTED_DOCS = {
    200: CLEAN[1],
    201: CLEAN[2].upper(),
    202: f"{random_text(_RNG, 40)}: {' '.join(BENCHMARK_ITEM.split()[5:15])}",
    203: "Log in with password=not-a-real-one today",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | TOXIC | INJECTED_DOCS
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": [*CLEAN, *TOXIC],
            "toxic": [0] * len(CLEAN) + [1] * len(TOXIC),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_each_stage_affects_only_target_rows(spark, folder):
    docs = table(spark, [*(CLEAN | TOXIC | INJECTED_DOCS).items(), *EDGE_CASE_ROWS])
    docs = docs.withColumns(
        {"n_chars": length("text").cast("long"), "tags": expr("map(1, 2)")}
    )
    dropped_ids, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = to_multiset(row.doc_id for row in docs.select("doc_id").collect())
        docs = stored(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        dropped_ids.append(
            input_ids
            - to_multiset(row.doc_id for row in docs.select("doc_id").collect())
        )

    assert dropped_ids == [
        to_multiset(TOXIC),
        to_multiset([200, 201, 9002, 9003, None, 9004]),
        to_multiset([202]),
        to_multiset([]),
    ]
    redacted_rows = docs.filter("doc_id = 203").select("text", "n_chars").collect()
    assert redacted_rows == [("Log in with [SECRET] today", 26)]
    tokens_df = corpus_pipeline.tokenize(spark, docs, folder)
    assert tokens_df.filter("round_trip").count() == docs.count()


def test_run_returns_tokens_for_cleaned_documents(spark, folder):
    tokenizer = load_piece_model().normalizer
    expected_texts = CLEAN | {203: "Log in with [SECRET] today"}
    actual = corpus_pipeline.run(spark, folder).select("doc_id", "ids").collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, tokenizer.encode(text)) for doc_id, text in expected_texts.items()
    )


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).collect() == []
