"""Pure-Python brute-force reference implementations used to verify the Spark code."""

import hashlib
import re
from itertools import combinations

from textkin.functions.stop_words import SHINGLE_STOP_WORDS, WORD_SET_STOP_WORDS


def tokens(text):
    return [
        word
        for word in re.findall("[a-z]+", text.lower())
        if word not in SHINGLE_STOP_WORDS
    ]


def shingle_set(text, size=2):
    words = tokens(text)
    return {
        " ".join(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    } - {""}


def words(text):
    return [
        w
        for w in re.findall("[a-z0-9_]+", text.lower())
        if w not in WORD_SET_STOP_WORDS
    ]


def whitespace_set(text):
    normalized = text.lower().rstrip(" \t\n\v\f\r")
    return (
        set(re.split("[ \t\n\v\f\r]", normalized)) if normalized or not text else set()
    )


def similarity(left, right):
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if left or right else 1.0


def signature(shingles, num_hashes=50):
    return [
        min(
            (hashlib.md5(f"seed_{n}|{s}".encode()).digest() for s in shingles),
            default=bytes(16),
        )
        for n in range(num_hashes)
    ]


def pairwise_similarities(sets):
    """Return the Jaccard similarity for every pair of keys, with the smaller key first."""
    return {
        (a, b): similarity(sets[a], sets[b]) for a, b in combinations(sorted(sets), 2)
    }


def scores_above(sets, threshold):
    """Return the pairs of non-empty sets whose similarity exceeds ``threshold``."""
    scores = pairwise_similarities(
        {key: members for key, members in sets.items() if members}
    )
    return {pair: score for pair, score in scores.items() if score > threshold}


def matches(texts, threshold=0.5):
    """Return the document pairs that match on an LSH band and meet the similarity threshold."""
    sets = {name: shingle_set(text) for name, text in texts.items() if text is not None}
    signatures = {name: signature(shingles) for name, shingles in sets.items()}
    return {
        (a, b): score
        for (a, b), score in pairwise_similarities(sets).items()
        if score >= threshold
        and any(
            signatures[a][i : i + 5] == signatures[b][i : i + 5]
            for i in range(0, 50, 5)
        )
    }


def components(edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def murmur3(data, seed=42):
    """Hash ``data`` with the 32-bit x86 variant of MurmurHash3."""

    def mul32(value, factor):
        return value * factor % 2**32

    def rotl32(value, bits):
        return (value << bits | value >> 32 - bits) % 2**32

    state = seed
    for offset in range(0, len(data), 4):
        block = data[offset : offset + 4]
        state ^= mul32(
            rotl32(mul32(int.from_bytes(block, "little"), 0xCC9E2D51), 15), 0x1B873593
        )
        if len(block) == 4:
            state = (rotl32(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = mul32(state ^ state >> 16, 0x85EBCA6B)
    state = mul32(state ^ state >> 13, 0xC2B2AE35)
    return state ^ state >> 16
