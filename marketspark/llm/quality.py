"""Quality rules, applied as a short-circuit cascade.

Each rule is first tried on a sample, to learn what it costs and how much it rejects. On the corpus
the rules then run in order of rejections per second, each on the documents of a batch that are
still left. The order changes the work done and the rule that is named, but never the verdict.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct

from marketspark.functions.values import alias_columns
from marketspark.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from marketspark.llm.frames import (
    Columns,
    map_batches,
    get_unused_column_name,
    valid_text,
    with_arrow_columns,
)
from marketspark.llm.units import (
    WORD_PATTERN,
    Lines,
    Words,
    window_fingerprints,
    window_start_mask,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _measure(compute: Callable[["Texts"], np.ndarray]) -> property:
    """A count per text that is computed when first asked for, and then handed on to subsets."""

    @wraps(compute)
    def known(texts: "Texts") -> np.ndarray:
        if compute.__name__ not in texts.measured:
            texts.measured[compute.__name__] = compute(texts)
        return texts.measured[compute.__name__]

    return property(known)


class Texts(NamedTuple):
    """A batch of texts, each split into the ``words`` between two ``offsets``, and their measures.

    Words are separated by ASCII white space, and given by their place in the ``vocabulary``.
    """

    raw: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    measured: dict[str, np.ndarray]

    @classmethod
    def of(cls, raw: pa.Array) -> Self:
        split = Words(*to_byte_buffers(raw))
        encoded = split.encoded()
        vocabulary = encoded.dictionary.cast(pa.large_string())
        return cls(raw, encoded.indices.to_numpy(), split.offsets, vocabulary, {})

    def only(self, wanted: np.ndarray) -> Self:
        words = self.words[np.repeat(wanted, self.n_words)]
        sizes = self.n_words[wanted]
        measured = {name: values[wanted] for name, values in self.measured.items()}
        return Texts(
            self.raw.filter(wanted),
            words,
            lengths_to_offsets(sizes),
            self.vocabulary,
            measured,
        )

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.offsets)

    @_measure
    def word_chars(self) -> np.ndarray:
        return self._summed(pc.utf8_length(self.vocabulary))

    @_measure
    def n_symbols(self) -> np.ndarray:
        data, offsets = to_byte_buffers(self.vocabulary)
        return self._summed(
            _count_flags_per_row(np.isin(np.arange(256), list(SYMBOLS))[data], offsets)
        )

    @property
    def n_lines(self) -> np.ndarray:
        """The lines that have a word."""
        return self._line_counts[:, 0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Those of them that equal an earlier one."""
        return self._line_counts[:, 1]

    @_measure
    def n_repeat_words(self) -> np.ndarray:
        """The words in runs of eight that occur twice or more, the first occurrence included."""
        prints = window_fingerprints(self.words, REPEAT_WINDOW)
        prints += offsets_to_row_indices(self.offsets).view(np.uint64)[: len(prints)]
        starts = window_start_mask(self.offsets, REPEAT_WINDOW)
        prints = prints[starts[: len(prints)]]
        starts[starts.copy()] = _flag_duplicates(prints)
        inside = starts.copy()
        for shift in range(1, REPEAT_WINDOW):
            inside[shift:] |= starts[:-shift]
        return _count_flags_per_row(inside, self.offsets)

    @_measure
    def n_stutters(self) -> np.ndarray:
        """The words that equal the word before."""
        same = self.words[:-1] == self.words[1:]
        return _count_flags_per_row(
            same & window_start_mask(self.offsets, 2)[:-1], self.offsets
        )

    @_measure
    def n_upper_words(self) -> np.ndarray:
        return self._summed(pc.utf8_is_upper(self.vocabulary))

    @_measure
    def n_letterless_words(self) -> np.ndarray:
        return self.n_words - self._summed(
            pc.match_substring_regex(self.vocabulary, r"\pL")
        )

    @_measure
    def _line_counts(self) -> np.ndarray:
        split = Lines(*to_byte_buffers(self.raw))
        lines = split.encoded()
        keys = offsets_to_row_indices(split.offsets) << 32 | lines.indices.to_numpy()
        has_word = np.asarray(pc.match_substring_regex(lines.dictionary, WORD_PATTERN))
        keys = keys[has_word[lines.indices.to_numpy()]]
        keys.sort()
        offsets = np.searchsorted(keys, np.arange(len(split.offsets)) << 32)
        return np.column_stack(
            [np.diff(offsets), _count_flags_per_row(keys[:-1] == keys[1:], offsets)]
        )

    def _summed(self, per_word: pa.Array | np.ndarray) -> np.ndarray:
        return row_sums(np.asarray(per_word, np.int32)[self.words], self.offsets)


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Texts], np.ndarray]


# Heuristics for prose in any language that separates its words, after Rae and others (2021).
QUALITY_RULES = (
    Rule("too_short", lambda t: t.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words,
    ),
    Rule("repeated_lines", lambda t: 100 * t.n_dup_lines > 50 * t.n_lines),
    Rule("stuttering", lambda t: 100 * t.n_stutters > 30 * t.n_words),
    Rule("symbols", lambda t: 100 * t.n_symbols > 10 * t.n_words),
    Rule(
        "word_length",
        lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words),
    ),
    Rule("shouting", lambda t: 100 * t.n_upper_words > 50 * t.n_words),
    Rule("few_letters", lambda t: 100 * t.n_letterless_words > 30 * t.n_words),
)


def profile(
    docs: DataFrame,
    rules: Sequence[Rule] = QUALITY_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Per ``rule``, the share it ``rejects`` of some ``sample_rows`` texts, and its mean time.

    Splitting a text into words is done once for all rules, and counts for none of them.
    """

    def try_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = Texts.of(batch["text"])
            for rule in rules:
                started = time.thread_time()
                rejected = rule.rejects(texts._replace(measured={})).sum()
                yield [rule.name], [len(batch)], [rejected], [
                    time.thread_time() - started
                ]

    def per_text(total: str) -> Column:
        return F.sum(total) / F.sum("tried")

    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select("text").sample(fraction=fraction, seed=seed)
    columns = "rule string, tried long, rejected long, spent double"
    trials = map_batches(sample.select(valid_text().alias("text")), try_rules, columns)
    means = alias_columns(rejects=per_text("rejected"), seconds=per_text("spent"))
    return trials.groupBy("rule").agg(*means)


def cascade(
    docs: DataFrame, rules: Sequence[Rule] = QUALITY_RULES, sample_rows: int = 2000
) -> list[Rule]:
    """The rules by falling rejections per second. Those that rejected nothing go cheapest first."""
    ranks = {
        rule: (-rejects / max(seconds, 1e-9), seconds)
        for rule, rejects, seconds in profile(docs, rules, sample_rows).collect()
    }
    return sorted(rules, key=lambda rule: ranks.get(rule.name, ()))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = QUALITY_RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Add the named counts of ``Texts``, the rule that a row was ``rejected_by``, and ``kept``.

    Each row is judged by its whole text alone, so null ids do not matter and repeated rows agree.
    A null or empty text measures 0 throughout, and the default rules reject it as too short. Runs
    of words are compared by 64-bit fingerprint. A task needs up to 25 times its longest text in
    memory.
    """
    ordered = cascade(docs, rules)

    def compute(raw: pa.Array) -> Columns:
        texts, rows, rejected_by = (
            Texts.of(raw),
            np.arange(len(raw)),
            np.full(len(raw), None),
        )
        counts = [getattr(texts, name) for name in measures]
        for rule in ordered:
            if len(rows) and (fails := rule.rejects(texts)).any():
                rejected_by[rows[fails]] = rule.name
                texts, rows = texts.only(~fails), rows[~fails]
        return *counts, rejected_by

    columns = ", ".join([*(f"{name} long" for name in measures), "rejected_by string"])
    judged = with_arrow_columns(docs, compute, [valid_text()], columns)
    return judged.withColumn("kept", isnull("rejected_by"))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = QUALITY_RULES
) -> DataFrame:
    """The rows that ``judge`` keeps, with exactly the columns they came with."""
    original = get_unused_column_name(docs)
    judged = evaluate_quality(docs.select("text", struct("*").alias(original)), rules)
    return judged.filter("kept").select(f"{original}.*")


def _count_flags_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    """Flags for the values that equal another. They are sorted in the process."""
    order = np.argsort(values)
    values.sort()
    ties = np.zeros(len(values) + 1, bool)
    ties[1:-1] = values[1:] == values[:-1]
    flags = np.empty(len(values), bool)
    flags[order] = ties[1:] | ties[:-1]
    return flags
