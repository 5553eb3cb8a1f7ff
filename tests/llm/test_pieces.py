"""Tests for suffix-array tokenization: parity with SentencePiece and encode/decode round trips."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import EDGE_CASE_ROWS, to_multiset, table
from textkin.llm import pieces
from textkin.llm.inputs import load_piece_model
from textkin.llm.piece_lattice import Lattice, text_to_symbols

_FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "▁",
    "the",
    "ing",
    "a",
    "aa",
    "--",
    "0",
    "<s>",
    "<0x41>",
    "é",
    "\0",
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def write_test_model(path, model_type, scores):
    """Write a SentencePiece model with a synthetic vocabulary and return its path."""
    proto = ModelProto(trainer_spec=TrainerSpec(model_type=model_type))
    proto.normalizer_spec.name = "identity"
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    path.write_bytes(proto.SerializeToString())
    return path


def test_suffix_array_finds_all_occurrences():
    text = "".join(random.Random(1).choices("ab\0😀", k=500))
    lattice = Lattice(
        dict.fromkeys(["a", "\0", "ab", "a\0", "aba", "😀😀", "c"], 0.0), is_bpe=False
    )
    assert to_multiset(zip(*lattice.occurrences(text_to_symbols(text)))) == to_multiset(
        (start, piece_index)
        for piece_index, piece in enumerate(lattice.pieces)
        for start in range(len(text))
        if text.startswith(piece, start)
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(_FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_ids_match_sentencepiece_for_arbitrary_text(model, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == model.normalizer.encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("letters", ["abc", "ab▁"])
def test_ids_match_sentencepiece_for_custom_vocabularies(tmp_path, kind, letters):
    rng = random.Random(2)
    subwords = [
        rng.choice("▁ab") + "".join(rng.choices(letters, k=1 + n % 3))
        for n in range(40)
    ]
    scores = {piece: -rng.randrange(64, 640) / 64 for piece in [*"▁abc", *subwords]}
    model = pieces.load_model(write_test_model(tmp_path / "made.model", kind, scores))
    texts = ["".join(rng.choices("aaabbbcc  xé", k=n % 40)) for n in range(300)]

    ids = model.encode(pa.array(texts))
    expected = model.normalizer.encode(texts, num_threads=1)
    assert ids.to_pylist() == expected
    assert model.decode(ids).to_pylist() == [
        model.normalizer.decode(e).encode() for e in expected
    ]


def test_full_word_cache_does_not_change_ids(model, monkeypatch):
    monkeypatch.setattr(pieces, "MEMORY_BYTES", 100)
    for texts in (["one two"], ["two, three four five six"], ["six one"], [""]):
        assert model.encode(pa.array(texts)).to_pylist() == model.normalizer.encode(
            texts
        )


def test_rejects_unsupported_model_types(tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        pieces.load_model(
            write_test_model(tmp_path / "made.model", TrainerSpec.WORD, {"▁": 0})
        )


def test_edge_case_rows_round_trip(spark, model):
    encoded_df = pieces.encode(table(spark, EDGE_CASE_ROWS), model, verify=True)
    assert to_multiset(encoded_df.collect()) == to_multiset(
        (doc_id, model.normalizer.encode(text or ""), True)
        for doc_id, text in EDGE_CASE_ROWS
    )
    decoded = pieces.decode(encoded_df, model).collect()
    assert to_multiset(decoded) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_reports_lossy_round_trip(spark, model):
    assert (
        not pieces.encode(table(spark, [(1, "a▁b")]), model, verify=True)
        .first()
        .round_trip
    )


def test_decodes_edge_case_ids(spark, model):
    token_ids = model.normalizer.encode("two words")
    invalid_byte_id = int(model.byte_ids[0xFF])
    cases = [None, [], [1, *token_ids, 2], [None, -1, 32_000], [invalid_byte_id]]
    encoded_df = table(
        spark, enumerate(cases), doc_id=pa.int64(), ids=pa.list_(pa.int32())
    )
    texts = [text for _, text in sorted(pieces.decode(encoded_df, model).collect())]
    assert texts == ["", "", "two words", " ⁇ " * 3, "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert pieces.decode(pieces.encode(table(spark, []), model), model).collect() == []
