"""Segment text into vocabulary pieces using a suffix array of the text.

Two binary searches find all occurrences of a piece. Each occurrence is a lattice edge between two
positions, and relaxing the edges in order of end position gives the last piece of the best path to
each position. For a unigram model, the best path has the highest total score. For a BPE model, it
is the unique path in which every adjacent pair of pieces, encoded in isolation, yields the same
pair. This is equivalent to running BPE on the whole text (Berglund and van der Merwe 2023).
"""

from collections.abc import Mapping
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

from textkin.llm.batches import sizes_to_offsets, ranges

# Sentinel for a character that no piece covers.
NO_PIECE = -1

_MAX_CACHED_PAIRS = 600_000


def text_to_symbols(text: str) -> np.ndarray:
    """Return the text's code points plus one, reserving 0 for padding and separators."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint32(1)


class _BpePairChecker:
    """Checks whether BPE preserves adjacent pieces, keyed by ``left * len(pieces) + right``."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        piece_to_index = {piece: index for index, piece in enumerate(pieces)}
        merges = sorted(
            (
                piece_to_index[piece[:split]] * len(pieces)
                + piece_to_index[piece[split:]],
                index,
            )
            for piece, index in piece_to_index.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_index and piece[split:] in piece_to_index
        )
        self._merging, self._merged = np.array(
            [*merges, (len(pieces) ** 2, 0)]
        ).T.copy()
        self._letters = np.array([piece_to_index[char] for char in "".join(pieces)])
        self._lengths = np.array([*map(len, pieces), 0])
        self._offsets = sizes_to_offsets(self._lengths[:-1])
        self._scores, self._known = scores, {}

    def hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that BPE preserves, caching the result per distinct pair."""
        encoded_pairs = pa.array(left * len(self._scores) + right).dictionary_encode()
        pairs = encoded_pairs.dictionary.to_numpy()
        results = np.fromiter(map(self._known.get, pairs.tolist(), repeat(-1)), np.int8)
        if (is_new := results < 0).any():
            if len(self._known) > _MAX_CACHED_PAIRS:
                self._known.clear()
            results[is_new] = self._survive(
                *np.divmod(pairs[is_new], len(self._scores))
            )
            self._known.update(zip(pairs[is_new].tolist(), results[is_new].tolist()))
        return results.view(bool)[encoded_pairs.indices.to_numpy()]

    def _survive(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode the pairs from their characters and return a mask of those left unchanged.

        All pairs are processed together, each applying its best-scoring, leftmost merge first.
        """
        pair_pieces = np.column_stack([left, right]).ravel()
        tokens = self._letters[
            ranges(self._offsets[pair_pieces], self._lengths[pair_pieces])
        ]
        pair_ids = np.repeat(
            np.arange(len(pair_pieces)) // 2, self._lengths[pair_pieces]
        )
        while True:
            bigram_keys = tokens[:-1] * len(self._scores) + tokens[1:]
            rule_indices = np.searchsorted(self._merging, bigram_keys)
            positions = np.flatnonzero(
                (self._merging[rule_indices] == bigram_keys) & (np.diff(pair_ids) == 0)
            )
            if not len(positions):
                break
            merged = self._merged[rule_indices[positions]]
            merge_pair_ids = pair_ids[positions]
            merge_scores = self._scores[merged]
            is_group_start = np.diff(merge_pair_ids, prepend=-1) != 0
            best_scores = np.maximum.reduceat(
                merge_scores, np.flatnonzero(is_group_start)
            )
            selected = np.flatnonzero(
                merge_scores == best_scores[np.cumsum(is_group_start) - 1]
            )
            selected = selected[np.diff(merge_pair_ids[selected], prepend=-1) != 0]
            tokens[positions[selected]] = merged[selected]
            tokens, pair_ids = (
                np.delete(values, positions[selected] + 1)
                for values in (tokens, pair_ids)
            )
        counts = np.bincount(pair_ids)
        return (counts == 1 + (left != NO_PIECE)) & (
            tokens[np.cumsum(counts) - 1] == right
        )


class Lattice:
    """Segments text with a model's scored pieces, indexed longest first in ``pieces``."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self.pieces = sorted(scores, key=len, reverse=True)
        self._scores = np.array([scores[piece] for piece in self.pieces])
        self._lengths = np.array([len(piece) for piece in self.pieces])
        self._search_keys = self._keys()
        self._neighbours = (
            _BpePairChecker(self.pieces, self._scores) if is_bpe else None
        )

    def segment(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and index of each piece on the best path through ``symbols``.

        Positions that no edge spans are boundaries on every path. The segments between them are
        therefore independent, and step n processes the n-th position of all segments at once.
        """
        starts, pieces = self.occurrences(symbols)
        ends = starts + self._lengths[pieces]
        positions = np.arange(len(symbols) + 1)
        max_ends = positions.copy()
        # Edges are ordered longest first; reverse them because the last write to an index wins.
        max_ends[starts[::-1] + 1] = ends[::-1]
        is_boundary = np.maximum.accumulate(max_ends) == positions
        depths = 1 + positions - np.maximum.accumulate(positions * is_boundary)

        steps = depths.astype(np.min_scalar_type(depths.max()))[ends - 1]
        order = np.argsort(steps, kind="stable")
        # Edges that begin a segment are remapped to start at position 0, which has no predecessor.
        edges = (
            np.where(is_boundary, 0, positions)[starts[order]],
            ends[order],
            pieces[order],
        )
        last_pieces = self._relax(edges, np.cumsum(np.bincount(steps)), len(positions))

        lengths = np.append(self._lengths, 1)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            cursors = cursors - lengths[last_pieces[cursors]]
            cursors = cursors[~is_boundary[cursors]]
            is_boundary[cursors] = True
        path = np.flatnonzero(is_boundary)
        return path[:-1], last_pieces[path[1:]]

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece index of every vocabulary match in ``symbols``."""
        # Suffixes only need sorting up to the longest piece length; NumPy compares them as strings.
        sort_order, lower_bounds, upper_bounds = self._search_keys
        padded = np.pad(symbols, (0, self._lengths[0]))
        suffixes = np.ndarray(
            len(symbols), lower_bounds.dtype, padded, strides=padded.strides
        )
        suffix_array = np.argsort(suffixes, kind="stable")
        range_starts = np.searchsorted(suffixes, lower_bounds, "left", suffix_array)
        counts = (
            np.searchsorted(suffixes, upper_bounds, "right", suffix_array)
            - range_starts
        )
        range_starts[sort_order], counts[sort_order] = (
            range_starts.copy(),
            counts.copy(),
        )
        return suffix_array[ranges(range_starts, counts)], np.repeat(
            np.arange(len(counts)), counts
        )

    def _keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pieces' lexicographic order and their lower and upper prefix-search bounds."""
        max_length = int(self._lengths[0])
        lower_bounds = np.zeros((len(self.pieces), max_length), np.uint32)
        lower_bounds[np.arange(max_length) < self._lengths[:, None]] = text_to_symbols(
            "".join(self.pieces)
        )
        upper_bounds = np.where(lower_bounds, lower_bounds, 2**31 - 1)
        lower_bounds, upper_bounds = (
            keys.view((np.str_, max_length)).ravel()
            for keys in (lower_bounds, upper_bounds)
        )
        order = np.argsort(lower_bounds)
        return order, lower_bounds[order], upper_bounds[order]

    def _relax(
        self, edges: tuple, step_offsets: np.ndarray, num_positions: int
    ) -> np.ndarray:
        """Relax the edges and return the last piece of the best path to each position."""
        last_pieces = np.full(num_positions, NO_PIECE)
        best_scores = np.append(0.0, np.full(num_positions - 1, -np.inf))
        for step_start, step_end in pairwise(step_offsets):
            starts, ends, pieces = (column[step_start:step_end] for column in edges)
            if self._neighbours is None:
                path_scores = best_scores[starts] + self._scores[pieces]
                np.maximum.at(best_scores, ends, path_scores)
                is_best = path_scores == best_scores[ends]
            else:
                is_best = self._neighbours.hold(last_pieces[starts], pieces)
            # Break ties in favour of the longest edge by writing it last.
            last_pieces[ends[is_best][::-1]] = pieces[is_best][::-1]
        return last_pieces
