"""Best-first search over one shard's posting lists, vectorized across a block of queries.

A sparse table per posting list returns the term's maximum impact in any document interval. The sum
of these maxima over a query's terms is an upper bound on every score in the interval, and is exact
for a single document. The intervals with the highest bounds are split at their maximum-impact
document until no bound reaches the query's k-th best score.
"""

from typing import NamedTuple

import numpy as np

from marketspark.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# Maximum intervals split per query in each step, reduced as needed to fit the lookup budget.
_SPLITS_PER_STEP, _LOOKUPS_PER_STEP = 32, 1 << 19


class PostingLists:
    """A shard's concatenated posting lists: their ``sizes``, ascending ``docs`` and ``impacts``."""

    def __init__(
        self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int
    ):
        self._bits = n_docs.bit_length()
        self._keys = (
            offsets_to_row_indices(lengths_to_offsets(sizes)) << self._bits | docs
        )
        # Break impact ties randomly, or consecutive duplicates would be split off one at a time.
        self._doc_of_lot = np.random.default_rng(0).permutation(n_docs)
        self._levels = np.log2(np.arange(sizes.max(initial=0) + 1).clip(1)).astype(
            np.int64
        )
        table = np.zeros((self._levels[-1] + 1, len(docs) + 1), np.int64)
        table[0, :-1] = impacts << self._bits | np.argsort(self._doc_of_lot)[docs]
        for level, (prev_row, row) in enumerate(zip(table, table[1:])):
            np.maximum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )
        self._table = table.ravel()
        self._width = table.shape[1]

    def inspect(
        self, list_ids: np.ndarray, n_lists: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score upper bound and the maximum-impact document of each interval.

        Each row of ``edges`` holds interval boundaries and is scored against the next ``n_lists``
        entries of ``list_ids``. Every row needs at least one posting list.
        """
        keys = list_ids[:, None] << self._bits | np.repeat(edges, n_lists, axis=0)
        positions = np.searchsorted(self._keys, keys)
        maxima = self._maxima(positions[:, :-1], positions[:, 1:])
        row_starts = lengths_to_offsets(n_lists)[:-1]
        tiebreakers = np.maximum.reduceat(maxima, row_starts) & ((1 << self._bits) - 1)
        return (
            np.add.reduceat(maxima >> self._bits, row_starts),
            self._doc_of_lot[tiebreakers],
        )

    def _maxima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each range's maximum from two overlapping power-of-two spans, or 0 if empty."""
        levels = self._levels[ends - starts]
        row_offsets = levels * self._width
        left = self._table[row_offsets + starts]
        right = self._table[row_offsets + ends - (1 << levels)]
        return np.maximum(left, right) * (ends > starts)


class TopKHits:
    """The running top ``k`` hits of each query, and the minimum score a new hit must reach."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.queries = self.scores = self.doc_ids = np.empty(0, np.int64)
        self.floors = np.ones(n_queries, np.int64)

    def offer(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        if not (is_competitive := scores >= self.floors[queries]).any():
            return
        queries = np.append(self.queries, queries[is_competitive])
        scores = np.append(self.scores, scores[is_competitive])
        doc_ids = np.append(self.doc_ids, doc_ids[is_competitive])
        order = np.lexsort([doc_ids, -scores, queries])
        ranks = _rank_within_groups(queries[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.queries, self.scores, self.doc_ids = (
            queries[top_k],
            scores[top_k],
            doc_ids[top_k],
        )
        self.floors[queries[kth]] = scores[kth]


class _Intervals(NamedTuple):
    query: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bound: np.ndarray
    peak: np.ndarray

    def only(self, selection: np.ndarray) -> "_Intervals":
        return _Intervals(*(column[selection] for column in self))


def search_shard(
    index: PostingLists,
    doc_ids: np.ndarray,
    list_ids: np.ndarray,
    offsets: np.ndarray,
    top_k: TopKHits,
) -> int:
    """Update ``top_k`` with the shard's competitive documents, and return how many were scored.

    ``offsets`` delimits each query's posting lists in ``list_ids``.
    """

    def build_intervals(queries: np.ndarray, edges: np.ndarray) -> _Intervals:
        n_lists = np.diff(offsets)[queries]
        bounds_and_peaks = index.inspect(
            list_ids[expand_ranges(offsets[queries], n_lists)], n_lists, edges
        )
        columns = (
            column.ravel()
            for column in (edges[:, :-1], edges[:, 1:], *bounds_and_peaks)
        )
        return _Intervals(np.repeat(queries, edges.shape[1] - 1), *columns)

    n_splits = np.clip(_LOOKUPS_PER_STEP // (len(list_ids) + 1), 1, _SPLITS_PER_STEP)
    active_queries = np.flatnonzero(np.diff(offsets))
    pending = build_intervals(
        active_queries, np.tile([0, len(doc_ids)], (len(active_queries), 1))
    )
    n_scored = 0
    while len(pending.query):
        scored = pending.only(pending.end - pending.start == 1)
        top_k.offer(scored.query, scored.bound, doc_ids[scored.start])
        n_scored += len(scored.query)

        needs_split = (pending.end - pending.start > 1) & (
            pending.bound >= top_k.floors[pending.query]
        )
        pending = pending.only(needs_split)
        order = np.lexsort([-pending.bound, pending.query])
        is_next = _rank_within_groups(pending.query[order]) < n_splits
        parents = pending.only(order[is_next])
        deferred = pending.only(order[~is_next])
        children = build_intervals(
            parents.query,
            np.column_stack(
                [parents.start, parents.peak, parents.peak + 1, parents.end]
            ),
        )
        pending = _Intervals(*map(np.append, deferred, children))
    return n_scored


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank in its group. ``group_ids`` must be sorted ascending."""
    return (
        np.arange(len(group_ids))
        - lengths_to_offsets(np.bincount(group_ids))[group_ids]
    )
