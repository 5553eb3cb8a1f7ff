"""Encode and decode text with a trained SentencePiece model.

Each task normalises a batch of texts, concatenates the uncached words and segments them with
``piece_lattice``. No piece crosses a word boundary, so a word's token ids do not depend on its
context. The ids match those of the SentencePiece library, and no shuffle is required.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from textkin.llm import batches
from textkin.llm.piece_lattice import NO_PIECE, Lattice, text_to_symbols

# Chunk sizes: bytes of text whose words are deduplicated together, and characters per suffix array.
POOL_BYTES = 3 * 1024 * 1024
INDEX_CHARACTERS = 128 * 1024

_CHUNK_IDS = 64 * 1024

# Size limit for each task's cache of segmented words and their token ids.
MEMORY_BYTES = 32 * 1024 * 1024

# SentencePiece's whitespace marker.
_SPACE = "▁"

_PieceType = ModelProto.SentencePiece


class _WordCache:
    """Caches each word's token ids across batches. Cleared when it exceeds ``MEMORY_BYTES``."""

    def __init__(self):
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, words: pa.Array, segment: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return the token ids of distinct ``words``, calling ``segment`` only on cache misses."""
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        chunks = batches.iter_chunk_slices(
            pc.utf8_length(new_words).to_numpy() + 1, INDEX_CHARACTERS
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(segment(new_words[chunk]) for chunk in chunks)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A unigram or BPE model prepared for use on executors. Create one with ``load_model``.

    ``ids`` is indexed by lattice piece index, ``byte_ids`` by byte value, and ``spellings`` and
    ``opens_with_padding`` by token id. ``has_phrases`` is true if any piece crosses a word
    boundary. ``is_seam`` is indexed by a byte pair read as one integer, and is true where no piece
    or character spans the pair.
    """

    normalizer: SentencePieceProcessor
    lattice: Lattice
    ids: np.ndarray
    byte_ids: np.ndarray | None
    unknown: int
    has_phrases: bool
    is_seam: np.ndarray
    spellings: pa.Array
    opens_with_padding: np.ndarray
    memory: _WordCache = field(default_factory=_WordCache)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, text_offsets = self._words(texts)
        ids_per_word = self.memory.ids_of(words.dictionary, self._segment).take(
            words.indices
        )
        return batches.lists_from_offsets(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        chunks = batches.iter_chunk_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _CHUNK_IDS
        )
        decoded = [self._spell(id_lists[chunk]) for chunk in chunks]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    def _spell(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown)
        data, piece_offsets = batches.strings_to_buffers(self.spellings.take(ids))
        offsets = piece_offsets[
            batches.sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        decoded = (
            batches.strings_from_buffers(data, offsets)
            .view(pa.large_binary())
            .cast(pa.binary())
        )

        is_padded = np.diff(offsets) > 0
        first_pieces = (
            np.searchsorted(piece_offsets, offsets[:-1][is_padded], "right") - 1
        )
        is_padded[is_padded] = self.opens_with_padding[ids[first_pieces]]
        return pc.if_else(
            is_padded, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise the texts and split them at boundaries that no piece can span.

        Returns the dictionary-encoded words and each text's offset into them.
        """
        normalised = [
            self.normalizer.normalize(text.as_py()) for text in texts.cast(pa.binary())
        ]
        data, offsets = batches.strings_to_buffers(
            pa.array(normalised, pa.large_binary())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.has_phrases:
            byte1, byte2, byte3 = _SPACE.encode()
            is_boundary[:-3] = (
                (data[:-2] == byte1) & (data[1:-1] == byte2) & (data[2:] == byte3)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        for start in (0, 1):
            byte_pairs = data[start:][: max(len(data) - start, 0) // 2 * 2].view("<u2")
            is_boundary[start + 1 : -1 : 2] |= self.is_seam[byte_pairs]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return batches.strings_from_buffers(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Segment each word and return its token ids."""
        offsets = batches.sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        symbols = text_to_symbols(" ".join(words.to_pylist()) + " ")
        symbols[offsets[1:] - 1] = 0
        starts, pieces = self.lattice.segment(symbols)

        is_unknown = (pieces == NO_PIECE) & (symbols[starts] != 0)
        counts = (pieces != NO_PIECE).astype(np.int64)
        if self.byte_ids is None:
            counts += is_unknown & ~np.roll(is_unknown, 1)
            ids = np.repeat(self.ids[pieces], counts)
        else:
            code_points = (symbols[starts[is_unknown]] - 1).astype("<u4")
            counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], code_points, "right"
            )
            utf8_bytes = np.frombuffer(
                code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(self.ids[pieces], counts)
            ids[np.repeat(is_unknown, counts)] = self.byte_ids[utf8_bytes]
        return batches.lists_from_offsets(
            ids, batches.sizes_to_offsets(counts)[np.searchsorted(starts, offsets)]
        )


def load_model(path: str | Path) -> PieceModel:
    """Load a ``.model`` file on the driver. The model is serialised to executors with each task."""
    serialized = Path(path).read_bytes()
    model = ModelProto.FromString(serialized)
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    scores = {
        entry.piece: entry.score
        for entry in model.pieces
        if entry.type == _PieceType.NORMAL
    }
    _validate_model(model, scores)

    processor = SentencePieceProcessor(model_proto=serialized)
    lattice = Lattice(scores, is_bpe=trainer_spec.model_type == TrainerSpec.BPE)
    piece_to_id = {entry.piece: token_id for token_id, entry in enumerate(model.pieces)}
    byte_ids = (piece_to_id[f"<0x{byte:02X}>"] for byte in range(256))
    piece_bytes = [
        _piece_to_bytes(entry, trainer_spec.unk_surface) for entry in model.pieces
    ]
    is_padded = (
        normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        normalizer=processor,
        lattice=lattice,
        ids=np.array(
            [*map(piece_to_id.get, lattice.pieces), processor.unk_id()], np.int32
        ),
        byte_ids=(
            np.fromiter(byte_ids, np.int32) if trainer_spec.byte_fallback else None
        ),
        unknown=processor.unk_id(),
        has_phrases=any(_SPACE in piece.lstrip(_SPACE) for piece in scores),
        # Without byte fallback, a run of unknown characters maps to one id and must not be split.
        is_seam=_build_boundary_mask(scores) & trainer_spec.byte_fallback,
        spellings=pa.array(piece_bytes, pa.large_binary()),
        opens_with_padding=np.array(
            [is_padded and piece.startswith(_SPACE) for piece in piece_to_id]
        ),
    )


def _validate_model(model: ModelProto, scores: dict[str, float]) -> None:
    trainer_spec = model.trainer_spec
    if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if any(
        entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError("user-defined and unused pieces are not supported")
    if (
        trainer_spec.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
    ):
        raise ValueError(
            "trailing space marks and denormalisation rules are not supported"
        )
    if not {_SPACE, *"".join(scores)} <= scores.keys():
        raise ValueError(
            "the space and every character of a piece must be pieces themselves"
        )


def _build_boundary_mask(pieces: Iterable[str]) -> np.ndarray:
    is_boundary = np.ones((256, 256), bool)
    is_boundary[0x80:0xC0] = False
    for left_byte, right_byte in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        is_boundary[right_byte, left_byte] = False
    return is_boundary.ravel()


def _piece_to_bytes(entry: ModelProto.SentencePiece, unknown: str) -> bytes:
    if entry.type == _PieceType.BYTE:
        return bytes.fromhex(entry.piece[3:5])
    special_surfaces = {_PieceType.CONTROL: "", _PieceType.UNKNOWN: unknown}
    return special_surfaces.get(entry.type, entry.piece.replace(_SPACE, " ")).encode()


def encode(documents: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenise each document and return ``doc_id, ids``.

    Rows with a null or duplicate ``doc_id`` are preserved. A null text produces no token ids.

    With ``verify``, the ids are decoded in the same task and a ``round_trip`` column reports
    whether the result equals the input. It is false wherever normalisation is lossy, as it is in
    every model for the character U+2581.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = model.encode(texts)
        return (
            [ids, pc.equal(model.decode(ids), texts.cast(pa.binary()))]
            if verify
            else [ids]
        )

    schema = "ids array<int>" + ", round_trip boolean" * verify
    return batches.map_texts(documents, encode_batch, schema, chunk_bytes=POOL_BYTES)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each ``doc_id, ids`` row to ``doc_id, text``.

    A null list decodes to an empty string, and control ids produce no output. Null and
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.select(
        "doc_id", batches.sanitize_text(decode_batch("ids")).alias("text")
    )
