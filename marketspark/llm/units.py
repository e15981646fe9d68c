"""Byte- and word-level tokenization of text batches, and sliding-window fingerprints."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract_all,
    sequence,
    substring,
    transform,
)
from xxhash import xxh3_64_intdigest

from marketspark.llm.arrays import (
    Ranges,
    ranges_to_mask,
    to_byte_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    find_true_runs,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maps each byte to lowercase, or to 0 if it is a term delimiter.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class Bytes:
    """A batch of texts with bytes as the units. ``offsets`` indexes the first unit of each text."""

    def __init__(self, data: np.ndarray, byte_offsets: np.ndarray):
        self.data = data
        self.byte_offsets = byte_offsets
        self.offsets = byte_offsets

    @staticmethod
    def excerpts(text: Column, step: int, overlap: int) -> Column:
        """Split the text into an array of chunks of ``step + overlap`` units, with stride ``step``."""
        starts = sequence(lit(1), length(text), lit(step))
        return transform(starts, lambda start: substring(text, start, step + overlap))

    def symbols(self) -> np.ndarray:
        """Return a small integer id per unit that uniquely identifies its value within the batch."""
        return self.data

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint per unit that is stable across batches."""
        return self.data

    def byte_ranges(self, starts: np.ndarray, ends: np.ndarray) -> Ranges:
        return starts, ends

    def widened(self, starts: np.ndarray, ends: np.ndarray) -> Ranges:
        """Expand the ranges to UTF-8 character boundaries."""
        is_continuation = np.append(self.data & 0xC0 == 0x80, False)
        is_continuation[self.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        return starts, ends


class Words:
    """Like ``Bytes``, with words as the units."""

    def __init__(self, data: np.ndarray, byte_offsets: np.ndarray):
        self.data, self.byte_offsets = data, byte_offsets
        self._in_word = self._word_bytes()
        index_dtype = np.int32 if len(data) < 2**31 else np.int64
        bounds = find_true_runs(self._in_word, byte_offsets)
        self.offsets = np.searchsorted(bounds[0], byte_offsets)
        self._starts, self._ends = (bound.astype(index_dtype) for bound in bounds)

    @staticmethod
    def excerpts(text: Column, step: int, overlap: int) -> Column:
        chunk_regex, step_regex = (
            rf"(?:\s*+\S++){{1,{max_words}}}+" for max_words in (step + overlap, step)
        )
        chunks = regexp_extract_all(
            text.cast("string"), lit(rf"\G(?=({chunk_regex})){step_regex}")
        )
        return chunks.cast("array<binary>")

    def symbols(self) -> np.ndarray:
        return self.encoded().indices.to_numpy()

    def fingerprints(self) -> np.ndarray:
        words = self.encoded()
        return hash_strings(words.dictionary)[words.indices.to_numpy()]

    def byte_ranges(self, starts: np.ndarray, ends: np.ndarray) -> Ranges:
        return self._starts[starts], self._ends[ends - 1]

    def widened(self, starts: np.ndarray, ends: np.ndarray) -> Ranges:
        return starts, ends

    def encoded(self) -> pa.DictionaryArray:
        """Return the words of the batch as a dictionary-encoded array."""
        offsets = lengths_to_offsets(self._ends - self._starts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self._in_word])]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)
        return words.dictionary_encode()

    def _word_bytes(self) -> np.ndarray:
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))


class Lines(Words):
    """Like ``Words``, with non-empty lines as the units."""

    def _word_bytes(self) -> np.ndarray:
        return self.data != 0x0A


class Terms(Words):
    """Words split on non-alphanumeric ASCII characters, with ASCII letters lowercased."""

    def __init__(self, data: np.ndarray, byte_offsets: np.ndarray):
        super().__init__(
            np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8),
            byte_offsets,
        )

    def _word_bytes(self) -> np.ndarray:
        return self.data != 0


class TermCounts(NamedTuple):
    """Per-text frequencies of the ``distinct`` terms, sorted by term index and then by row."""

    distinct: pa.Array
    terms: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        tokens = Terms(*to_byte_buffers(texts))
        encoded = tokens.encoded()
        packed_keys = offsets_to_row_indices(tokens.offsets)
        packed_keys |= np.left_shift(encoded.indices.to_numpy(), 32, dtype=np.int64)
        packed_keys.sort()
        runs = run_offsets(packed_keys)
        return cls(
            encoded.dictionary,
            *np.divmod(packed_keys[runs[:-1]], 1 << 32),
            np.diff(runs),
        )


Units = Bytes | Words


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64)


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` units fits in one text."""
    return ranges_to_mask(offsets[:-1], offsets[1:] - (width - 1), offsets[-1])


def window_fingerprints(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit fingerprint of each sliding window of ``width`` values by prefix doubling."""
    multipliers = iter(mix_bits(np.arange(1, 66)) | np.uint64(1))
    hashes = values.astype(np.uint64) * next(multipliers)
    span = 1
    while span < width:
        step = min(span, width - span)
        combined = hashes[:-step] * next(multipliers)
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all 64 input bits."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
