"""Bit-sliced Hamming distance comparisons of 64-bit fingerprints, 64 at a time.

Fingerprints are transposed into bit planes: a word of plane ``b`` holds bit ``b`` of a block of 64
fingerprints, one per lane. Distances from a probe to a block use bit-sliced counters, so a few
bitwise operations update all 64. A block is pruned once every lane exceeds the radius.
"""

from collections.abc import Iterator

import numpy as np

from textkin.llm.batches import iter_chunk_slices, ranges

LANES = 64

# Number of probe-block comparisons processed per chunk.
CHUNK_COMPARISONS = 16_384

_ALL = np.uint64(2**LANES - 1)


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes with one word per block."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all ``i, j`` within ``radius`` and ``starts[i] <= j < stops[i]``."""
    planes = to_planes(fingerprints)
    active = np.flatnonzero(starts < stops)
    first_block = starts[active] // LANES
    block_counts = (stops[active] - 1) // LANES - first_block + 1
    for chunk in iter_chunk_slices(block_counts, CHUNK_COMPARISONS):
        probes = np.repeat(active[chunk], block_counts[chunk])
        blocks = ranges(first_block[chunk], block_counts[chunk])
        skip_low = np.maximum(starts[probes] - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - stops[probes], 0).astype(
            np.uint64
        )
        masks = (_ALL << skip_low) & (_ALL >> skip_high)
        indices, masks = _lanes_within_radius(
            planes, fingerprints[probes], blocks, masks, radius
        )
        hits = np.flatnonzero(
            np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little")
        )
        comparison_idx = indices[hits // LANES]
        yield probes[comparison_idx], blocks[comparison_idx] * LANES + hits % LANES


def _lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of unpruned comparisons and masks of their lanes within the radius."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(masks), _ALL * (bias >> i & 1), np.uint64) for i in range(width)
    ]
    indices = np.arange(len(masks))

    for low in range(0, len(planes), 2):
        a, b = (
            planes[bit, blocks] ^ (probes >> bit & 1) * _ALL for bit in (low, low + 1)
        )
        # A carry-save adder consumes two planes at once and propagates a single carry.
        half_sum = a ^ b
        counter_bits[0], carry = (
            counter_bits[0] ^ half_sum,
            a & b | counter_bits[0] & half_sum,
        )
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        masks = masks & ~carry
        if not masks.all():
            keep = np.flatnonzero(masks)
            indices, probes, blocks, masks = (
                indices[keep],
                probes[keep],
                blocks[keep],
                masks[keep],
            )
            counter_bits = [bits[keep] for bits in counter_bits]
        if not len(indices):
            break
    return indices, masks
