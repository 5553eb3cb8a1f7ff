"""Vectorized MD5 (RFC 1321) for batches of short strings.

A signature needs one digest per shingle and seed, which dominates the runtime. Almost every such
message fits in one 64-byte block, so NumPy can run the 64 steps on thousands of them at once,
several times faster than calling Spark's ``md5`` on each.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

# The initial state, rotations, additive constants and word order from RFC 1321.
_START = np.array([[0x67452301], [0xEFCDAB89], [0x98BADCFE], [0x10325476]], np.uint32)
_ROTATIONS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_SINES = np.array(
    [int(abs(math.sin(step + 1)) * 2**32) for step in range(64)], np.uint32
)
_WORD_OF_STEP = [(n, 5 * n + 1, 3 * n + 5, 7 * n)[n // 16] % 16 for n in range(64)]

_BLOCK_PAYLOAD = 55

# Messages per batch: enough to amortise NumPy call overhead, few enough to fit in the CPU cache.
_WIDTH = 16_384


def _allocate_aligned_rows(rows: int, width: int) -> np.ndarray:
    """Allocate rows of 32-bit words, each cache-line aligned for faster vectorized loops."""
    stride = -(-width // 16) * 16
    buffer = np.empty(rows * stride + 16, "<u4")
    start = -buffer.ctypes.data % 64 // 4
    return buffer[start : start + rows * stride].reshape(rows, stride)[:, :width]


def _padded_blocks(
    data: np.ndarray, lengths: np.ndarray, prefix_len: int
) -> np.ndarray:
    """Build one block per string as 16 rows of words, with ``prefix_len`` leading zero bytes."""
    blocks = np.zeros((len(lengths), 64), np.uint8)
    ends = lengths + prefix_len
    columns = np.arange(64)
    blocks[(columns >= prefix_len) & (columns < ends[:, None])] = data
    blocks[np.arange(len(lengths)), ends] = 0x80
    words = _allocate_aligned_rows(16, len(lengths))
    words[:] = blocks.view("<u4").T
    words[14] = ends * 8
    return words


def _compress(
    words: Sequence[np.ndarray | None], prefix_words: np.ndarray, batch_size: int
) -> np.ndarray:
    """Compute the four MD5 state words for each of ``batch_size`` single-block messages.

    A message is the sum of its column of ``words``, where ``None`` is a row of zeros, and the 16
    ``prefix_words`` shared by all messages.
    """
    state = _allocate_aligned_rows(5, batch_size)
    state[:4] = _START
    a, b, c, d, scratch = state
    addends = _SINES + prefix_words[_WORD_OF_STEP]
    for step, word in enumerate(words[i] for i in _WORD_OF_STEP):
        if step < 16:
            np.bitwise_xor(c, d, scratch)
            scratch &= b
            scratch ^= d
        elif step < 32:
            np.bitwise_xor(b, c, scratch)
            scratch &= d
            scratch ^= c
        elif step < 48:
            np.bitwise_xor(b, c, scratch)
            scratch ^= d
        else:
            np.invert(d, scratch)
            scratch |= b
            scratch ^= c
        a += scratch
        a += addends[step]
        if word is not None:
            a += word
        rotation = _ROTATIONS[step // 16][step % 4]
        np.left_shift(a, rotation, scratch)
        a >>= 32 - rotation
        a |= scratch
        a += b
        a, b, c, d = d, a, b, c
    state[:4] += _START
    return state[:4]


class _PaddedBatch:
    """Strings packed into padded MD5 blocks, reusable across prefixes of the same length."""

    def __init__(self, strings: pa.Array, prefix_len: int) -> None:
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        lengths = np.diff(offsets)
        self.fits = lengths + prefix_len <= _BLOCK_PAYLOAD
        self.blocks = _padded_blocks(
            data[np.repeat(self.fits, lengths)], lengths * self.fits, prefix_len
        )
        self.words = [row if row.any() else None for row in self.blocks]
        self.overlong = strings.filter(pa.array(~self.fits)).to_pylist()

    def digests(self, prefix: bytes) -> np.ndarray:
        prefix_words = np.frombuffer(prefix.ljust(64, b"\0"), "<u4")
        digests = _compress(self.words, prefix_words, len(self.fits)).view(">u4")
        if self.overlong:
            fallback_digests = b"".join(
                hashlib.md5(prefix + string).digest() for string in self.overlong
            )
            digests[:, ~self.fits] = (
                np.frombuffer(fallback_digests, ">u4").reshape(-1, 4).T
            )
        return digests


def prefixed_digests(
    prefixes: Sequence[bytes], strings: pa.Array
) -> Iterator[np.ndarray]:
    """For each short prefix, yield the digests of ``prefix + string`` for all ``strings``.

    Each result has one column per string and four rows of 32-bit words, most significant first.
    Sorting the strings by length speeds this up, because all-zero block rows are skipped.
    """
    strings = strings.cast(pa.large_binary())
    for prefix_len, prefix_group in groupby(prefixes, len):
        batches = [
            _PaddedBatch(strings[i : i + _WIDTH], prefix_len)
            for i in range(0, len(strings), _WIDTH)
        ]
        for prefix in prefix_group:
            yield np.hstack(
                [batch.digests(prefix) for batch in batches], dtype=np.uint32
            )
