"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

``repeats`` routes each document excerpt to every reference block where it may have a long match.
Within a block, documents are greedily factorized against the indexed text of earlier documents: an
index lookup finds the start of a factor, and word comparison extends it as far as possible. A
greedy parse can split a window, so windows that cross the end of a factor are looked up as well.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from marketspark.llm.arrays import Ranges
from marketspark.llm.repeats import RepeatSearch, remove_spans, find_repeated_spans
from marketspark.llm.units import Words


def remove_copied_passages(
    docs: DataFrame, window: int = 13, *, shard_words: int = 1 << 17
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, the ``removed`` word index ranges, and the ``kept`` text, which
    retains the whitespace around removed passages. Words are split on ASCII whitespace and compared
    exactly. Windows are matched against the original input, not the text left after removal.

    Null or empty text has no words and yields an empty string. Rows with a null id are excluded
    from matching and keep their text. Rows that share an id are all returned and are never
    deduplicated against each other. A reference block holds about ``shard_words`` words.

    Long texts are searched in chunks. Removing spans takes up to 20 times a text's size in memory.
    """
    search = RepeatSearch(
        Words, long_factors, window, window * 2 // 3 or 1, shard_words
    )
    return remove_spans(docs, find_repeated_spans(docs, search), Words, "n_words")


def long_factors(block: Words, doc_ids: np.ndarray, window: int) -> Ranges:
    """Return the factors of at least ``window`` words. Excerpts must be sorted by document id."""
    factors = list(_lz_factorize(block.symbols(), block.offsets, doc_ids, window))
    return tuple(np.array(factors, np.int64).reshape(-1, 2).T)


def _lz_factorize(
    words: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, window: int
) -> Iterator[tuple[int, int]]:
    """Yield factor ranges. Only literals are indexed, as a factor's text is already indexed."""
    index: dict[bytes, int] = {}
    packed, width = words.tobytes(), words.itemsize
    excerpt_ends = np.repeat(offsets[1:], np.diff(offsets))
    reference_ends = offsets[np.searchsorted(doc_ids, doc_ids)].tolist()
    for pos, end, reference_end in zip(
        offsets.tolist(), offsets[1:].tolist(), reference_ends
    ):
        while pos + window <= end:
            match_pos = index.setdefault(
                packed[width * pos : width * (pos + window)], pos
            )
            if match_pos < reference_end:
                length = _common_prefix_length(
                    words[pos:end], words[match_pos : excerpt_ends[match_pos]]
                )
                yield pos, pos + length
                # Resume at the first window that extends past the end of the factor.
                pos += length - window
            pos += 1


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    max_length = min(len(left), len(right))
    length = 0
    chunk_size = 256
    while length < max_length:
        chunk = slice(length, min(length + chunk_size, max_length))
        if (mismatches := left[chunk] != right[chunk]).any():
            return length + int(mismatches.argmax())
        length, chunk_size = chunk.stop, 2 * chunk_size
    return max_length
