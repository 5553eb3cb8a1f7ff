"""Tests for separator-based token counting against a sequential scan of each file."""

import numpy as np
import pytest

from tests.llm.support import to_multiset
from textkin.llm import token_counts
from textkin.llm.token_counts import count_tokens


def iter_expected_documents(tokens, separator):
    start, doc_index = 0, 0
    for pos, token in enumerate(tokens):
        if token == separator:
            yield doc_index, start, pos - start, True
            start, doc_index = pos + 1, doc_index + 1
    if start < len(tokens):
        yield doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    "dtype, separator, block", [("<u2", 0x0100, 7), (">u4", 70_000, 1000)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, separator, block
):
    monkeypatch.setattr(token_counts, "GROUP_BLOCKS", 3)
    rng = np.random.default_rng(1)
    # Two consecutive ids of 1 contain the bytes of the 16-bit separator at an unaligned offset.
    files = {
        "mixed.bin": rng.choice([1, 2, 3, 4, separator], 400).tolist(),
        "one long 100% #1.bin": [separator] + [1] * 200 + [separator, 2, 2],
        "only_ends.bin": [separator] * 15,
        "no_end.bin": [1] * 21,
        "on_edges.bin": ([1] * 6 + [separator]) * 4,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes())
    (tmp_path / "notes.txt").write_text("not a token file")
    (tmp_path / "torn.bin").write_bytes(
        np.array([5, separator], dtype).tobytes() + b"\1"
    )
    files["torn.bin"] = [5, separator]

    rows = count_tokens(
        spark, str(tmp_path), separator, dtype, block_tokens=block
    ).collect()
    assert to_multiset(
        (file.rpartition("/")[2], *rest) for file, *rest in rows
    ) == to_multiset(
        (name, *document)
        for name, tokens in files.items()
        for document in iter_expected_documents(tokens, separator)
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).collect() == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, str(tmp_path), 70_000)
