"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is the encoding of a word if and only if every adjacent pair, taken in isolation,
encodes to itself (Berglund and van der Merwe, 2023). A cheap greedy longest-match tokenization can
therefore be verified pair by pair. Only the words that fail fall back to iterative merging.

Tokens are identified by symbol ids: 0 to 255 are the bytes, and 256 + i is the result of merge i.
"""

import heapq
from array import array
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd

from marketspark.llm.arrays import expand_ranges, find_row_indices

N_BYTES = 256
# Words are processed in lockstep, so longer ones are matched in chunks and merged individually.
_LONG_WORD_BYTES = 256
_NONE, _NEVER = -1, 2**31 - 1


class Merges:
    """A BPE merge table, given as symbol pairs in priority order."""

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        self.spellings = [bytes([byte]) for byte in range(N_BYTES)]
        for left, right in pairs:
            self.spellings.append(self.spellings[left] + self.spellings[right])
        self._lengths = np.array([len(token_bytes) for token_bytes in self.spellings])
        self._left, self._right = np.array(
            [*[(_NONE, _NONE)] * N_BYTES, *pairs]
        ).T.copy()
        self._pairs = pd.Index((self._left << 32 | self._right)[N_BYTES:])
        self._edges, self._node_symbols = self._trie()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words and return their concatenated symbols with per-word offsets."""
        symbol_at = self.propose(data, offsets)
        invalid_words = self.refuted(symbol_at, offsets)
        starts = offsets[invalid_words]
        lengths = np.diff(offsets)[invalid_words]
        is_short = lengths <= _LONG_WORD_BYTES
        self._merge_together(data, starts[is_short], lengths[is_short], symbol_at)
        merge_table = (
            {} if is_short.all() else dict(zip(self._pairs.tolist(), count(N_BYTES)))
        )
        for start, end in zip(starts[~is_short], (starts + lengths)[~is_short]):
            symbol_at[start:end] = _merge_single_word(
                data[start:end].tolist(), merge_table
            )
        positions = np.flatnonzero(symbol_at != _NONE)
        return symbol_at[positions], np.searchsorted(positions, offsets)

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the symbol starting at each byte under greedy longest matching, or ``_NONE``."""
        n_chunks = -(-np.diff(offsets) // _LONG_WORD_BYTES)
        starts = np.repeat(offsets[:-1], n_chunks) + _LONG_WORD_BYTES * expand_ranges(
            0 * n_chunks, n_chunks
        )
        ends = np.append(starts, len(data))[1:]
        symbol_at = np.full(len(data), _NONE)
        while len(starts):
            match_start = starts
            pos = starts
            end = ends
            node = np.zeros_like(starts)
            while len(match_start):
                node = self._edges.get_indexer(node << 8 | data[pos]) + 1
                symbols = self._node_symbols[node]
                matched = np.flatnonzero(symbols != _NONE)
                symbol_at[match_start[matched]] = symbols[matched]
                active = np.flatnonzero((node > 0) & (pos + 1 < end))
                match_start = match_start[active]
                pos = pos[active] + 1
                end = end[active]
                node = node[active]
            starts = starts + self._lengths[symbol_at[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return symbol_at

    def refuted(self, symbol_at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposed encoding has an incompatible adjacent pair."""
        positions = np.flatnonzero(symbol_at != _NONE)
        symbols = symbol_at[positions]
        word_ids = find_row_indices(offsets, positions)
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_compatible = self._compatible(
            symbols[pair_starts],
            symbols[pair_starts + 1],
            np.full(len(pair_starts), _NEVER),
        )
        return np.unique(word_ids[pair_starts[~is_compatible]])

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NEVER, ranks + N_BYTES)

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge before ``limit`` crosses the boundary between the two symbols.

        The merges that built them are undone in reverse order. At each step, the two symbols at the
        boundary must not have an earlier merge; ties go to the leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._merged(left, right) < limit
            is_compatible[pending[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= N_BYTES)
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_is_later = left > right
            limit = np.where(left_is_later, left, right + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the symbols that BPE can actually produce. Edge i leads to node i + 1."""
        merged = np.arange(N_BYTES, len(self.spellings))
        reachable = [True] * N_BYTES
        for symbol, is_compatible in zip(
            merged, self._compatible(self._left[merged], self._right[merged], merged)
        ):
            reachable.append(
                is_compatible
                and reachable[self._left[symbol]]
                and reachable[self._right[symbol]]
            )
        edges, terminals = {}, {}
        for symbol in np.flatnonzero(reachable):
            node = 0
            for byte in self.spellings[symbol]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminals[node] = symbol
        symbols = [terminals.get(node, _NONE) for node in range(len(edges) + 1)]
        return pd.Index(list(edges)), np.array(symbols)

    def _merge_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        symbol_at: np.ndarray,
    ) -> None:
        """Re-encode words in ``symbol_at`` in place, applying each one's earliest merge per step."""
        positions = expand_ranges(starts, lengths)
        symbol_at[positions] = symbols = data[positions].astype(np.int64)
        next_merge = self._merged(symbols, np.roll(symbols, -1))
        while len(lengths):
            ends = np.cumsum(lengths)
            next_merge[ends - 1] = _NEVER
            best_merge = np.minimum.reduceat(
                next_merge << 32 | np.arange(len(positions)), ends - lengths
            )
            has_merge = best_merge >> 32 != _NEVER
            symbols = best_merge[has_merge] >> 32
            idx = best_merge[has_merge] & 0xFFFFFFFF
            symbol_at[positions[idx]], symbol_at[positions[idx + 1]] = symbols, _NONE
            next_merge[idx - 1] = self._merged(symbol_at[positions[idx - 1]], symbols)
            next_merge[idx] = self._merged(
                symbols, symbol_at[positions.take(idx + 2, mode="wrap")]
            )
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[idx + 1] = False
            positions = positions[keep_mask]
            next_merge = next_merge[keep_mask]
            lengths = lengths[has_merge] - 1


def _merge_single_word(symbol_at: list[int], merge_table: dict[int, int]) -> list[int]:
    """Encode one word in O(n log n), using a heap of pairs ordered by merge rank and position."""
    size, heap = len(symbol_at), []
    prev_pos = array("i", range(-1, size))
    next_pos = array("i", range(1, size + 1))

    def get_merge(pos: int) -> int | None:
        has_pair = pos >= 0 and next_pos[pos] < size
        return (
            merge_table.get(symbol_at[pos] << 32 | symbol_at[next_pos[pos]])
            if has_pair
            else None
        )

    def push_merge(pos: int) -> None:
        if symbol := get_merge(pos):
            heapq.heappush(heap, symbol << 32 | pos)

    for pos in range(size):
        push_merge(pos)
    while heap:
        symbol, pos = divmod(heapq.heappop(heap), 1 << 32)
        if symbol == get_merge(pos):
            right_pos = next_pos[pos]
            symbol_at[pos], symbol_at[right_pos] = symbol, _NONE
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            push_merge(prev_pos[pos])
            push_merge(pos)
    return symbol_at
