"""Benchmark contamination detection using winnowing (Schleimer et al. 2003).

Each window of ``window`` words is fingerprinted by its minimum-hash k-gram. The selection depends
only on the window, so two texts that share a window also share a fingerprint, and no overlap of
that length is missed. Document and benchmark fingerprints are joined, and each candidate match is
extended word by word in both directions. A match is kept if it spans at least one window.

A bounded-size bitmap of the benchmark fingerprints filters out nearly all document fingerprints on
the map side. Texts are read once and not shuffled.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    reverse,
    sort_array,
    split,
    struct,
    zip_with,
)

from textkin.llm.batches import Words, lists_from_offsets, map_texts
from textkin.llm.selection import merge_spans, row_key, without
from textkin.operators import skew
from textkin.storage import stored

# Number of 64-bit bitmap words per fingerprint. The bitmap is capped at 32 MB.
BITMAP_WORDS_EACH = 16
MAX_BITMAP_WORDS = 4 * 1024 * 1024

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIELDS = ["hash", "needs", "place", "before", "gram", "after"]
_SCHEMA = (
    "n_words long, fingerprints array<struct<"
    "hash: long, needs: long, place: long, before: string, gram: string, after: string>>"
)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram_size: int = 6
) -> DataFrame:
    """Return ``doc_id, n_words, spans, items`` for every row, including null and duplicate ids.

    ``spans`` holds the disjoint ``start, end`` word ranges covered by ``window`` consecutive words
    of any ``item_id, text`` benchmark row, and ``items`` holds the sorted, distinct matching ids.
    Shorter items must match in full. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Null and wordless texts on either side never match. An item
    with a null id contributes to ``spans`` but not ``items``. ``gram_size`` only affects cost.
    """
    word_counts, matches = _compute_overlaps(documents, benchmark, window, gram_size)
    return word_counts.join(matches.hint("merge"), "key", "left").select(
        "key.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("spans", "items")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram_size: int = 6
) -> DataFrame:
    """Drop the rows in which ``find_overlaps`` finds a match, keeping all columns."""
    _, matches = _compute_overlaps(documents, benchmark, window, gram_size)
    return without(documents, stored(matches.select("key")))


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, gram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, n_words`` for all documents and ``key, spans, items`` for matching ones."""
    if window < 1 or gram_size < 1:
        raise ValueError("window and gram must be positive")
    item_grams = stored(_item_fingerprints(benchmark, window, gram_size))
    size = skew.measure(item_grams)
    lengths = [length for (length,) in item_grams.select("needs").distinct().collect()]
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_bitmap(item_grams, size.rows)
    )
    doc_rows = stored(
        _document_fingerprints(documents, lengths or [window], gram_size, bitmap)
    )

    doc_grams = doc_rows.select("key", inline("fingerprints"))
    if size.is_small:
        item_grams = skew.suffix_columns(item_grams, "2", "hash").hint("broadcast")
        candidates = skew.suffix_columns(doc_grams, "1", "hash").join(
            item_grams, "hash"
        )
    else:
        candidates = skew.skew_join(doc_grams, item_grams, "hash")
    spans = merge_spans(col("ranges.start"), col("ranges.end"))
    matches = (
        _extend_matches(candidates)
        .groupBy("key")
        .agg(
            collect_set(struct("start", "end")).alias("ranges"),
            sort_array(collect_set("item_id")).alias("items"),
        )
        .select("key", spans.alias("spans"), "items")
    )
    return doc_rows.select("key", "n_words"), matches


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the rightmost minimum in each sliding window of ``width`` hashes."""
    count = max(len(hashes) - width + 1, 0)
    min_hashes = hashes[:count]
    offsets = np.zeros(count, np.int32)
    for offset in range(1, width):
        shifted = hashes[offset : offset + count]
        offsets[shifted <= min_hashes] = offset
        min_hashes = np.minimum(min_hashes, shifted)
    return np.arange(count) + offsets


def _hash_words(words: Words) -> np.ndarray:
    encoded = words.values.view(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def _compute_fingerprints(
    words: Words, lengths: list[int], gram_size: int, predicate
) -> list:
    """Winnow at each window length, storing the context needed to extend each fingerprint.

    ``predicate(length, text_indices, hashes)`` returns a mask of the fingerprints to keep.
    """
    word_hashes = _hash_words(words)
    text_indices = []
    fingerprints = []
    for length in lengths:
        k = min(gram_size, length)
        hashes = word_hashes
        for offset in range(1, k):
            hashes = hashes[:-1] * _MULTIPLIER + word_hashes[offset:]
        positions = winnow(hashes, length - k + 1)
        positions = positions[
            words.owner[: len(positions)] == words.owner[length - 1 :]
        ]
        positions = positions[np.diff(positions, prepend=-1) != 0]
        positions = positions[
            predicate(length, words.owner[positions], hashes[positions])
        ]

        text_idx = words.owner[positions]
        text_start = words.first[text_idx]
        text_stop = words.first[text_idx + 1]
        fields = [
            hashes[positions].view(np.int64),
            np.full(len(positions), length),
            positions - text_start,
            words.phrases(np.maximum(positions + k - length, text_start), positions),
            words.phrases(positions, positions + k),
            words.phrases(positions + k, np.minimum(positions + length, text_stop)),
        ]
        text_indices.append(text_idx)
        fingerprints.append(pa.StructArray.from_arrays(fields, _FIELDS))
    text_indices = np.concatenate(text_indices)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(words.first)))
    return [
        words.counts,
        lists_from_offsets(pa.concat_arrays(fingerprints).take(order), offsets),
    ]


def _item_fingerprints(benchmark: DataFrame, window: int, gram_size: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list:
        words = Words(texts)
        windows = np.clip(words.counts, 1, window)
        lengths = np.unique(windows).tolist()
        return _compute_fingerprints(
            words, lengths, gram_size, lambda n, idx, _: windows[idx] == n
        )

    items = map_texts(benchmark, fingerprint_batch, _SCHEMA, keep=["item_id"])
    return items.select("item_id", inline("fingerprints")).distinct()


def _document_fingerprints(
    documents: DataFrame, lengths: list[int], gram_size: int, bitmap: Broadcast
) -> DataFrame:
    def may_match(
        _length: int, _text_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        bitmap_words = bitmap.value[(hashes >> 6) % len(bitmap.value)]
        return (bitmap_words >> (hashes & 63) & 1).astype(bool)

    def fingerprint_batch(texts: pa.Array) -> list:
        return _compute_fingerprints(Words(texts), lengths, gram_size, may_match)

    return map_texts(documents, fingerprint_batch, _SCHEMA, keep=[row_key(documents)])


def _build_bitmap(fingerprints: DataFrame, count: int) -> np.ndarray:
    bitmap = np.zeros(min(BITMAP_WORDS_EACH * count + 1, MAX_BITMAP_WORDS), np.uint64)
    indices, bits = (
        fingerprints.groupBy(expr(f"shiftrightunsigned(hash, 6) % {len(bitmap)}"))
        .agg(expr("bit_or(shiftleft(1L, CAST(hash & 63 AS int)))"))
        .toArrow()
        .columns
    )
    bitmap[indices.to_numpy()] = bits.to_numpy().view(np.uint64)
    return bitmap


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Return ``key, item_id, start, end`` for candidates that extend to a full matching window."""

    def split_words(name: str) -> Column:
        return array_remove(split(name, " "), "")

    def match_length(a: Column, b: Column) -> Column:
        is_equal = zip_with(a, b, lambda left, right: left.eqNullSafe(right))
        return array_position(array_append(is_equal, False), False) - 1

    n_left = match_length(
        reverse(split_words("before1")), reverse(split_words("before2"))
    )
    n_right = F.size(split_words("gram1")) + match_length(
        split_words("after1"), split_words("after2")
    )
    extent = struct(
        (col("place1") - n_left).alias("start"), (col("place1") + n_right).alias("end")
    )
    return (
        candidates.filter("gram1 = gram2 AND needs1 = needs2")
        .select(
            "key1", "item_id2", "needs1", skew.evaluate_once(extent).alias("extent")
        )
        .filter("extent.end - extent.start >= needs1")
        .selectExpr("key1 AS key", "item_id2 AS item_id", "extent.*")
    )
