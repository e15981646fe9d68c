"""Byte-level pre-tokenization: split text into words before BPE merges are applied.

A word is a run of letters, digits or other visible characters, with at most one leading space; an
English contraction; or a run of whitespace. Splitting is vectorised over the bytes of a batch.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from marketspark.llm.arrays import Ranges, expand_ranges

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One sample per character class: letter, digit and other visible character.
# A character that the pre-tokenizer groups with none of them is whitespace.
_PROBE_CHARS = "a1!"
_WHITESPACE_CLASS = len(_PROBE_CHARS)


def word_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the word offsets of valid UTF-8 texts. Each special token is a separate word."""
    special_starts, special_ends = _find_special_tokens(special_tokens, data, offsets)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[np.concatenate([offsets, special_starts, special_ends])] = True
    char_classes = _classify_bytes(data)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_whitespace = char_classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace[is_continuation] -= 1
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + step]]
            matches = matches[data[matches + step] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    is_boundary[
        expand_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _find_special_tokens(
    special_tokens: Iterable[bytes], data: np.ndarray, offsets: np.ndarray
) -> Ranges:
    raw_bytes, spans = data.tobytes(), []
    if present_tokens := sorted(
        (token for token in special_tokens if token in raw_bytes), key=len
    ):
        pattern = re.compile(b"|".join(map(re.escape, reversed(present_tokens))))
        text_bounds = pairwise(offsets.tolist())
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(raw_bytes, *bounds)
        ]
    return tuple(np.array(spans, np.int64).reshape(-1, 2).T)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    char_classes = _classify_code_points(range(0x80))[data & 0x7F]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii_indices] = np.repeat(
        _classify_code_points(distinct.tolist())[inverse], byte_widths
    )
    return char_classes


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    """Classify code points with ``tokenizers``, as its Unicode tables may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        matches = (len(pre_tokenize(probe + character)) == 1 for probe in _PROBE_CHARS)
        return next(
            (class_id for class_id, is_match in enumerate(matches) if is_match),
            _WHITESPACE_CLASS,
        )

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)
