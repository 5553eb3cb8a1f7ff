"""Tests that excluding rows by key gives the same result on every code path."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, to_multiset, table
from textkin.llm import selection
from textkin.operators import skew
from textkin.storage import stored


@pytest.mark.parametrize("cells", [1, 4, 1000], ids=["full", "crowded", "sparse"])
def test_bitmap_prefilter_does_not_change_result(spark, monkeypatch, cells):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(selection, "SIEVE_CELLS", cells)
    rows = [
        *((doc_id, "go" if doc_id % 3 else "stay") for doc_id in range(150)),
        (None, "go"),
    ]
    docs_df = table(spark, [*rows, *EDGE_CASE_ROWS]).selectExpr(
        "*", "1 AS cell", "2 AS bits"
    )
    excluded_keys_df = stored(
        docs_df.filter("text = 'go'").select(selection.row_key(docs_df))
    )
    filtered_df = selection.without(docs_df, excluded_keys_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(row[:2] for row in filtered_df.collect()) == to_multiset(
        [*rows[:150:3], *EDGE_CASE_ROWS]
    )
