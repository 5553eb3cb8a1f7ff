"""MinHash signatures (Broder 1997) and locality-sensitive hashing (LSH) band keys."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, arrow_udf, zip_with

from textkin.functions.md5 import prefixed_digests
from textkin.functions.text import bind
from textkin.settings import require_banding, require_positive

# The prefix that the i-th hash function prepends to a shingle before computing its MD5.
SEED_PREFIX = "seed_{}|"

# Elements per chunk. MD5 runs once per distinct shingle in a chunk, but uses about 200 bytes for
# each; the fast hash family scans a chunk once per hash function, so its chunks fit the CPU cache.
_MD5_SLICE = 100_000
_FAST_SLICE = 32_000


def _iter_set_chunks(sets: pa.Array, length: int):
    """Yield ``(row indices, set sizes, elements)`` for chunks of complete, non-empty sets."""
    sizes = pc.list_value_length(sets).fill_null(0).to_numpy()
    non_empty_rows = np.flatnonzero(sizes)
    sizes = sizes[non_empty_rows]
    offsets = np.cumsum(sizes) - sizes
    elements = sets.flatten()
    chunk_starts = np.flatnonzero(np.diff(offsets // length, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(non_empty_rows)]):
        yield non_empty_rows[start:stop], sizes[start:stop], elements.slice(
            offsets[start], sizes[start:stop].sum()
        )


def _to_list_array(values: pa.Array, length: int, reference: pa.Array) -> pa.Array:
    """Split ``values`` into fixed-length lists, null where ``reference`` is null."""
    offsets = pa.array(np.arange(len(reference) + 1) * length, pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=reference.is_null())


def min_digests(
    digests: np.ndarray, codes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each set's minimum digest. ``codes`` holds digest column indices, ordered by set."""
    leading_words = digests[0].take(codes)
    offsets = np.cumsum(sizes) - sizes
    min_indices = np.flatnonzero(
        leading_words == np.repeat(np.minimum.reduceat(leading_words, offsets), sizes)
    )
    candidates = digests[:, codes[min_indices]]
    if len(min_indices) > len(sizes):
        order = np.lexsort(
            [*candidates[::-1], np.searchsorted(offsets, min_indices, "right")]
        )
        candidates = candidates[:, order[np.searchsorted(min_indices, offsets)]]
    return candidates.T


def md5_signature(shingles: Column | str, num_hashes: int = 50) -> Column:
    """Return the minimum 16-byte MD5 digest of the shingles per seed; zeros for an empty set."""
    require_positive(num_hashes=num_hashes)
    prefixes = [SEED_PREFIX.format(seed).encode() for seed in range(num_hashes)]

    @arrow_udf("array<binary>")
    def compute_signatures(sets: pa.Array) -> pa.Array:
        signatures = np.zeros((len(sets), num_hashes, 4), ">u4")
        for row_indices, sizes, elements in _iter_set_chunks(sets, _MD5_SLICE):
            encoded = elements.dictionary_encode()
            length_order = np.argsort(
                pc.binary_length(encoded.dictionary).to_numpy(), kind="stable"
            )
            distinct_shingles = encoded.dictionary.take(length_order)
            codes = np.argsort(length_order)[encoded.indices.to_numpy()]
            for seed, digests in enumerate(
                prefixed_digests(prefixes, distinct_shingles)
            ):
                signatures[row_indices, seed] = min_digests(digests, codes, sizes)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        values = pa.Array.from_buffers(
            pa.binary(16),
            len(sets) * num_hashes,
            [None, pa.py_buffer(signatures.tobytes())],
        )
        return _to_list_array(values.cast(pa.binary()), num_hashes, sets)

    return compute_signatures(shingles)


def band_keys(
    signature: Column | str, num_hashes: int, bands: int, rows: int
) -> Column:
    """Return one 16-byte key per band of an MD5 signature, hashing the band's index and values."""
    require_banding(num_hashes, bands, rows)
    values_sql = ", ".join(f"digests[band * {rows} + {i}]" for i in range(rows))
    key_sql = f"unhex(md5(concat(CAST(CAST(band AS string) AS binary), {values_sql})))"
    return bind(
        signature, "digests", f"transform(sequence(0, {bands - 1}), band -> {key_sql})"
    )


def compute_band_key_matrix(
    sets: pa.Array, bands: int, rows: int, seed: int
) -> np.ndarray:
    """Compute the keys for ``fast_band_keys``, with one row per band and one column per set."""
    random_values = np.random.PCG64(seed % 2**64).random_raw((bands, rows + 1))
    salts = random_values[:, :1]
    multipliers = random_values[:, 1:] | np.uint64(1)
    keys = np.tile(salts, len(sets))
    for set_indices, sizes, values in _iter_set_chunks(sets, _FAST_SLICE):
        values = values.to_numpy().view(np.uint64)
        offsets = np.cumsum(sizes) - sizes
        for band, band_multipliers in zip(keys, multipliers):
            band[set_indices] += np.minimum.reduceat(
                np.outer(band_multipliers, values), offsets, 1
            ).sum(axis=0)
    return keys.view(np.int64)


def fast_band_keys(elements: Column | str, bands: int, rows: int, seed: int) -> Column:
    """Compute one 64-bit key per band directly from a set of hashed elements.

    The elements are already uniform 64-bit hashes, so multiplying by an odd number permutes them:
    a single multiplication replaces a digest computation.
    """
    require_positive(bands=bands, rows=rows)

    @arrow_udf("array<long>")
    def compute_keys(sets: pa.Array) -> pa.Array:
        return _to_list_array(
            pa.array(compute_band_key_matrix(sets, bands, rows, seed).T.ravel()),
            bands,
            sets,
        )

    return compute_keys(elements)


def count_equal_positions(first: Column | str, second: Column | str) -> Column:
    """Count the positions at which two signatures have the same value."""
    return array_size(array_remove(zip_with(first, second, lambda x, y: x == y), False))


def candidate_probability(similarity: Column, bands: int, rows: int) -> Column:
    """Return the probability that two sets with this similarity share at least one band."""
    return 1 - F.pow(1 - F.pow(similarity, rows), bands)
