"""Detect and collapse periodic runs: spans of text that repeat the same word sequence.

Every word in a run occurs in it at least twice, so a segment can be split at any singleton (a word
that occurs only once in the segment). Splitting can create new singletons, so it repeats until
every segment is stable. This prunes almost all ordinary prose. The remaining segments are probed
at every lag, at just enough positions to detect each run. Documents are processed independently,
so no shuffle is needed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketspark.llm.arrays import (
    Ranges,
    binary_array,
    ranges_to_mask,
    expand_ranges,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    row_sums,
    find_row_indices,
    run_offsets,
    find_true_runs,
)
from marketspark.llm.frames import Columns, text_bytes, with_arrow_columns
from marketspark.llm.units import Words

_OUTPUT_SCHEMA = """
    n_words long, runs array<struct<start: long, length: long, period: long>>,
    n_removed long, kept binary
"""
# Initial number of words to scan for singletons at each end of a segment.
_INITIAL_SCAN_WIDTH = 1024
_PROBES_PER_BATCH = 1 << 18
# The two largest primes below 2 ** 32, each with an arbitrary base for polynomial fingerprints.
_HASH_PARAMS = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add each text's ``n_words``, its periodic ``runs``, ``n_removed`` and the ``kept`` text.

    A run has a ``start`` and a ``length`` in words, and its smallest ``period``. It spans at least
    ``min_words`` words and two periods, and cannot be extended in either direction. Runs may
    overlap or nest, and are sorted by start and then by period. A word is removed, along with the
    preceding whitespace, if it falls after the first period of any run that contains it.

    Words are split on ASCII whitespace and compared exactly; word sequences are compared by 64-bit
    fingerprint. Each result depends only on the row's full text, so ids are ignored and duplicate
    rows get the same result. A null or empty text has no runs and an empty ``kept`` string. A text
    of n words takes O(n log n) time and about 70 bytes of memory per word.
    """
    if min_words < 2:
        raise ValueError("a run needs at least two words")

    def collapse_batch(texts: pa.Array) -> Columns:
        words = Words(*to_byte_buffers(texts))
        starts, ends, periods = find_periodic_runs(
            words.symbols(), words.offsets, min_words
        )
        relative_starts = (
            starts - words.offsets[find_row_indices(words.offsets, starts)]
        )
        fields = {"start": relative_starts, "length": ends - starts, "period": periods}
        runs = pa.StructArray.from_arrays(fields.values(), list(fields))
        runs_per_text = list_array(runs, np.searchsorted(starts, words.offsets))
        return (
            np.diff(words.offsets),
            runs_per_text,
            *_remove_word_ranges(words, starts + periods, ends),
        )

    collapsed_df = with_arrow_columns(
        docs, collapse_batch, [text_bytes()], _OUTPUT_SCHEMA
    )
    return collapsed_df.withColumn("kept", collapsed_df["kept"].cast("string"))


def find_periodic_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return run starts, ends and periods as three rows, for the texts delimited by ``offsets``."""
    starts, ends = find_stable_segments(symbols, offsets, min_length)
    segment_offsets = lengths_to_offsets(ends - starts)
    runs = _scan_lags(
        symbols[ranges_to_mask(starts, ends, len(symbols))], segment_offsets, min_length
    )
    runs[:2] += (starts - segment_offsets[:-1])[
        find_row_indices(segment_offsets, runs[0])
    ]
    return runs[:, np.lexsort([runs[2], runs[0]])]


def find_stable_segments(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> Ranges:
    """Return the maximal segments of at least ``min_length`` symbols that have no singletons.

    Singletons are searched for from both ends inwards. This bounds the cost of a split by the size
    of the part it removes, even when each split exposes only one new singleton.
    """
    prev_pos, next_pos = _find_prev_next_occurrences(symbols)

    def find_singletons(start: int, end: int, scan_width: int) -> np.ndarray:
        left_end = min(start + scan_width, end)
        windows = slice(start, left_end), slice(max(left_end, end - scan_width), end)
        singletons = np.concatenate(
            [
                w.start + np.flatnonzero((prev_pos[w] < start) & (next_pos[w] >= end))
                for w in windows
            ]
        )
        return (
            singletons
            if len(singletons) or 2 * scan_width >= end - start
            else find_singletons(start, end, 2 * scan_width)
        )

    def filter_by_length(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        return np.column_stack([starts, ends])[ends - starts >= min_length].tolist()

    pending = filter_by_length(offsets[:-1], offsets[1:])
    stable = []
    while pending:
        start, end = pending.pop()
        if len(split_points := find_singletons(start, end, _INITIAL_SCAN_WIDTH)):
            pending += filter_by_length(
                np.append(start, split_points + 1), np.append(split_points, end)
            )
        else:
            stable.append((start, end))
    return tuple(np.array(sorted(stable), np.int64).reshape(-1, 2).T)


def _find_prev_next_occurrences(symbols: np.ndarray) -> Ranges:
    """For each position, return the previous and next positions that hold the same symbol."""
    order = np.left_shift(symbols, 32, dtype=np.int64)
    order |= np.arange(len(symbols), dtype=np.int32)
    order.sort()
    order = order.astype(np.int32)
    same_symbol = symbols[order[1:]] == symbols[order[:-1]]
    prev_pos = np.full_like(order, -1)
    next_pos = np.full_like(order, len(order))
    prev_pos[order[1:]] = np.where(same_symbol, order[:-1], -1)
    next_pos[order[:-1]] = np.where(same_symbol, order[1:], len(order))
    return prev_pos, next_pos


def _scan_lags(symbols: np.ndarray, offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Find the runs in all segments by extending each probe while the symbols match at its lag."""
    spans_equal = _RollingHash(symbols).equal
    runs = np.empty((3, 0), np.int64)
    lengths = np.diff(offsets)
    for positions, lags, segments in _generate_probes(offsets, lengths, min_length):
        is_candidate = (
            symbols[positions] == symbols[positions + lags]
        ) & ~_is_redundant_probe(runs, positions, lags)
        if not is_candidate.any():
            continue
        positions, lags, segments = (
            positions[is_candidate],
            lags[is_candidate],
            segments[is_candidate],
        )
        min_matches = _min_required_matches(lags, min_length)
        max_lengths = np.minimum(min_matches, positions - offsets[segments])
        n_backward = _search_max_length(
            lambda i, n: spans_equal(positions[i] - n, lags[i], n), max_lengths
        )
        # A match that extends back to the previous probe is handled by that probe.
        max_lengths = np.where(
            n_backward < min_matches, offsets[segments + 1] - positions - lags, 0
        )
        n_forward = _search_max_length(
            lambda i, n: spans_equal(positions[i], lags[i], n), max_lengths
        )
        is_run = (n_forward > 0) & (n_backward + n_forward >= min_matches)
        runs = np.hstack(
            [
                runs,
                np.stack([positions - n_backward, positions + n_forward + lags, lags])[
                    :, is_run
                ],
            ]
        )
        # Stop probing a segment that is one whole run: it cannot contain a longer-period run.
        lengths[
            segments[is_run & (n_backward + n_forward + lags == lengths[segments])]
        ] = 0
    # Deduplicate, since a run is also detected at multiples of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_offsets(runs[0], runs[1])[:-1]]


def _min_required_matches(lags: np.ndarray, min_length: int) -> np.ndarray:
    """Return how many consecutive symbols must match at each lag to form a run."""
    return np.maximum(min_length - lags, lags)


def _generate_probes(
    offsets: np.ndarray, lengths: np.ndarray, min_length: int
) -> Iterator[tuple]:
    """Yield probe positions, lags and segments, short lags first, spaced so no run is missed."""
    lag_start = 1
    while 2 * lag_start <= lengths.max(initial=0):
        lag_end = lag_start + min(lag_start, _PROBES_PER_BATCH)
        n_lags = (np.minimum(lengths // 2 + 1, lag_end) - lag_start).clip(0)
        segments = np.repeat(np.arange(len(lengths)), n_lags)
        lags = expand_ranges(np.full_like(n_lags, lag_start), n_lags)
        strides = _min_required_matches(lags, min_length)
        probe_offsets = lengths_to_offsets(
            (lengths[segments] - lags - 1) // strides + 1
        )
        for batch_start in range(0, probe_offsets[-1], _PROBES_PER_BATCH):
            probe_indices = np.arange(
                batch_start, min(batch_start + _PROBES_PER_BATCH, probe_offsets[-1])
            )
            rows = find_row_indices(probe_offsets, probe_indices)
            positions = (
                offsets[segments[rows]]
                + (probe_indices - probe_offsets[rows]) * strides[rows]
            )
            yield positions, lags[rows], segments[rows]
        lag_start = lag_end


def _is_redundant_probe(
    runs: np.ndarray, positions: np.ndarray, lags: np.ndarray
) -> np.ndarray:
    """Return a mask of the probes that lie at least one full period inside a shorter-period run.

    Any run through them would share that period (Fine and Wilf, 1965), so it is already known.
    """
    starts, ends, periods = runs[:, runs[2] < lags.min()]
    order = np.argsort(starts + periods)
    max_ends = np.maximum.accumulate(np.append(0, (ends - periods)[order]))
    return (
        positions + lags
        < max_ends[np.searchsorted((starts + periods)[order], positions, "right")]
    )


def _search_max_length(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], max_lengths: np.ndarray
) -> np.ndarray:
    """Return each entry's greatest length, up to ``max_lengths``, that satisfies ``predicate``.

    Uses exponential search followed by binary search.
    """
    low = np.zeros_like(max_lengths)
    high = max_lengths.copy()
    pending = np.flatnonzero(max_lengths)
    while len(pending):
        candidates = np.minimum(
            2 * low[pending] + 1, (low[pending] + high[pending] + 1) // 2
        )
        is_valid = predicate(pending, candidates)
        low[pending[is_valid]], high[pending[~is_valid]] = (
            candidates[is_valid],
            candidates[~is_valid] - 1,
        )
        pending = pending[low[pending] < high[pending]]
    return low


class _RollingHash:
    """Compares two symbol spans in constant time using polynomial prefix hashes."""

    def __init__(self, symbols: np.ndarray):
        self._tables = []
        for prime, base in _HASH_PARAMS:
            values = np.ones(len(symbols) + 1, np.uint64)
            n_computed = 1
            while len(next_block := values[n_computed : 2 * n_computed]):
                next_block[:] = (
                    values[: len(next_block)] * pow(base, n_computed, prime) % prime
                )
                n_computed *= 2
            powers = values.astype(np.uint32)
            values[1:] *= symbols.astype(np.uint32)
            values %= prime
            np.cumsum(values, out=values)
            values %= prime
            self._tables.append((np.uint64(prime), powers, values.astype(np.uint32)))

    def equal(
        self, starts: np.ndarray, lags: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for prime, powers, prefix_sums in self._tables:
            left_hash, right_hash = (
                prime + prefix_sums[pos + lengths] - prefix_sums[pos]
                for pos in (starts, starts + lags)
            )
            is_equal &= left_hash % prime * powers[lags] % prime == right_hash % prime
        return is_equal


def _remove_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Remove the word ranges and return the removed word counts and the remaining texts.

    No range may include the first word of a text.
    """
    starts, ends = find_true_runs(
        ranges_to_mask(starts, ends, words.offsets[-1]), words.offsets
    )
    range_offsets = np.searchsorted(starts, words.offsets)
    _, byte_starts = words.byte_ranges(starts - 1, starts)
    _, byte_ends = words.byte_ranges(starts, ends)
    retained_bytes = words.data[
        ~ranges_to_mask(byte_starts, byte_ends, len(words.data))
    ]
    retained_offsets = (
        words.byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[range_offsets]
    )
    return row_sums(ends - starts, range_offsets), binary_array(
        retained_bytes, retained_offsets
    )
