"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

``repeats`` partitions the text so that identical substrings always share a shard. Each shard's
suffixes are sorted in linear time with SA-IS (Nong, Zhang and Chan, 2009), and the common prefixes
of adjacent suffixes come from the permuted LCP array (Kärkkäinen, Manzini and Puglisi, 2009). In each
run of suffixes with a long enough common prefix, all but the earliest occurrence are duplicates.
"""

import numpy as np
from pyspark.sql import DataFrame

from marketspark.llm.arrays import (
    Ranges,
    expand_ranges,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    find_true_runs,
)
from marketspark.llm.repeats import RepeatSearch, remove_spans, find_repeated_spans
from marketspark.llm.units import Bytes, window_start_mask

# One vectorized step (a wave) costs about as much as scanning this many slots in a Python loop.
_SLOTS_PER_WAVE = 300


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    *,
    whole_characters: bool = True,
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same one, even if
    overlapping. Substrings are matched against the original input, not the text left after removal.
    Adds ``n_bytes``, ``n_removed``, the ``removed`` byte ranges and the ``kept`` text. With
    ``whole_characters``, ranges are widened so that ``kept`` is valid UTF-8; otherwise they are
    exact and ``kept`` is binary.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep their
    text. Duplicate rows count as one document and get the same result. Different texts with the
    same id are ordered by text hash. Each suffix array covers about ``shard_bytes`` bytes.

    Long texts are searched in chunks. Removing spans takes up to 10 times a text's size in memory.
    """
    search = RepeatSearch(
        Bytes, repeated_strings, length, length * 2 // 3 or 1, shard_bytes
    )
    return remove_spans(
        docs, find_repeated_spans(docs, search), Bytes, "n_bytes", whole_characters
    )


def repeated_strings(shard: Bytes, doc_ids: np.ndarray, length: int) -> Ranges:
    """Return the ranges in which every ``length``-byte substring occurs earlier in the shard."""
    text = np.append(shard.symbols().astype(np.int32) + 1, np.int32(0))
    order = build_suffix_array(text)
    group_starts = np.flatnonzero(permuted_lcp(text, order)[order] < length)
    # Suffixes whose window crosses the end of an excerpt are sorted too, but are not occurrences.
    is_valid = np.append(window_start_mask(shard.offsets, length), False)[order]
    first_positions = np.minimum.reduceat(
        np.where(is_valid, order, len(text)), group_starts
    )
    is_duplicate = is_valid & (
        order > np.repeat(first_positions, np.diff(group_starts, append=len(text)))
    )
    duplicate_start_mask = np.zeros(len(shard.data), bool)
    duplicate_start_mask[order[is_duplicate]] = True
    starts, ends = find_true_runs(duplicate_start_mask, shard.offsets)
    return starts, ends + length - 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of 32-bit symbols that end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _is_s_type(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    # Inducing from leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    initial_order = _induced_sort(text, is_s_type, lms_positions)
    order = (np.cumsum(is_lms) - 1)[initial_order[is_lms[initial_order]]]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = build_suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_positions[order])


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its lexicographic predecessor, in text order.

    If both suffixes follow the same symbol, the value is one less than at the previous position.
    Only the remaining (irreducible) positions are compared, which is O(n log n) in the worst case.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    positions = np.arange(len(text))
    pending = np.flatnonzero(text[positions - 1] != text[predecessors - 1])
    match_ends, width = positions.copy(), 2
    while len(pending):
        indices = match_ends[pending, None] + np.arange(width)
        predecessor_indices = indices + (predecessors[pending] - pending)[:, None]
        mismatches = text.take(indices, mode="clip") != text.take(
            predecessor_indices, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_ends[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending, width = pending[~has_mismatch], 2 * width
    return np.maximum.accumulate(match_ends) - positions


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag suffixes smaller than the next. A run of equal symbols takes the type of its last."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[changes] < text[changes + 1], True)
    return np.repeat(run_is_s_type, np.diff(changes, prepend=-1, append=len(text) - 1))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[same_length]
    mismatches = (
        text[expand_ranges(starts[same_length], sizes)]
        != text[expand_ranges(starts[same_length + 1], sizes)]
    )
    is_new = np.ones(len(order) - 1, bool)
    is_new[same_length] = row_sums(mismatches, lengths_to_offsets(sizes)) > 0
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(is_new)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the order of all other suffixes.

    A forward scan places each L-type suffix after visiting its successor, and a backward scan does
    the same for S-type suffixes. Empty slots hold 0, which induces nothing.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(text))
    lms_positions = lms_positions[np.argsort(text[lms_positions], kind="stable")]
    lms_counts = np.bincount(text[lms_positions], minlength=len(bucket_offsets) - 1)
    order = np.zeros(len(text), np.int32)
    order[expand_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = lms_positions
    scan = (
        _induce_scan_in_waves
        if _estimate_wave_count(text) * _SLOTS_PER_WAVE < len(text)
        else _induce_scan
    )
    scan(order, np.roll(text * ~is_s_type, 1), bucket_offsets[:-1])
    scan(order[::-1], np.roll(text * is_s_type, 1), len(text) - bucket_offsets[1:])
    return order


def _induce_scan(order: np.ndarray, before: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``order`` and append each suffix's predecessor to the bucket given by ``before``."""
    slots = memoryview(order)
    predecessor_buckets = memoryview(before)
    next_free = heads.tolist()
    for suffix in slots:
        if bucket := predecessor_buckets[suffix]:
            slots[slot := next_free[bucket]] = suffix - 1
            next_free[bucket] = slot + 1


def _induce_scan_in_waves(
    order: np.ndarray, before: np.ndarray, heads: np.ndarray
) -> None:
    """Run a vectorized scan for small alphabets. Each wave handles all filled slots of a bucket."""
    next_free = heads.copy()
    before = before.astype(np.min_scalar_type(len(heads)))
    buckets = np.arange(len(heads))[:: 1 if heads[0] == 0 else -1]
    for bucket, start, end in zip(
        buckets, heads[buckets], [*heads[buckets[1:]], len(order)]
    ):
        while start < end:
            suffixes = order[
                start : next_free[bucket] if next_free[bucket] > start else end
            ]
            targets = before[suffixes]
            start = start + len(suffixes)
            counts = np.bincount(targets, minlength=len(next_free))
            by_target = np.argsort(targets, kind="stable")[counts[0] :]
            order[expand_ranges(next_free[1:], counts[1:])] = suffixes[by_target] - 1
            next_free[1:] += counts[1:]


def _estimate_wave_count(text: np.ndarray) -> int:
    """Sum each symbol's longest run length, which is how often its bucket appends to itself."""
    runs = run_offsets(text)
    max_run_lengths = np.zeros(text.max() + 1, np.int64)
    np.maximum.at(max_run_lengths, text[runs[:-1]], np.diff(runs))
    return max_run_lengths.sum()
