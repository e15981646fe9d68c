import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketspark.llm import queries
from marketspark.llm.arrays import lengths_to_offsets
from marketspark.llm.periodic import (
    collapse_runs,
    find_periodic_runs,
    find_stable_segments,
)
from tests.llm.brute_force import summarize_periodic_runs, runs_of
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_edge_case_docs,
    create_docs_df,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan

loops = st.tuples(st.lists(st.integers(0, 3), max_size=9), st.integers(1, 7))
periodic_text_strategy = st.lists(loops, max_size=6).map(
    lambda parts: [s for p, n in parts for s in p * n]
)


def detect_runs(symbols, min_words: int = 12) -> list[tuple]:
    runs = find_periodic_runs(
        np.array(symbols, np.int32), lengths_to_offsets([len(symbols)]), min_words
    )
    return [(start, end - start, period) for start, end, period in runs.T.tolist()]


def fibonacci_word(length: int) -> list[int]:
    word = [0]
    while len(word) < length:
        word = [
            replacement
            for symbol in word
            for replacement in ([0] if symbol else [0, 1])
        ]
    return word[:length]


@settings(deadline=None, max_examples=300)
@given(st.lists(periodic_text_strategy, max_size=4), st.integers(2, 14))
def test_finds_all_runs_without_crossing_document_boundaries(texts, min_words):
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = find_periodic_runs(np.array(sum(texts, []), np.int32), offsets, min_words)
    assert runs.T.tolist() == [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in runs_of(text, min_words)
    ]


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(1500),
        [i.bit_count() % 2 for i in range(3100)],
        ([0] * 300 + [1]) * 3 + [0] * 200,
        [0, 1] * 150 + [0] + [0, 1] * 150,
    ],
    ids=["Fibonacci", "Thue-Morse", "nested", "out of step"],
)
def test_runs_match_brute_force_on_highly_repetitive_sequences(symbols):
    assert detect_runs(symbols) == runs_of(symbols)


@settings(deadline=None)
@given(st.lists(st.integers(0, 12), max_size=80), st.integers(2, 8))
def test_splits_segments_until_no_singleton_words_remain(symbols, min_words):
    def split(start, end):
        counts = Counter(symbols[start:end])
        for pos in range(start, end):
            if counts[symbols[pos]] == 1:
                return split(start, pos) + split(pos + 1, end)
        return [(start, end)] if end - start >= min_words else []

    segments = find_stable_segments(
        np.array(symbols, np.int32), lengths_to_offsets([len(symbols)]), min_words
    )
    assert list(zip(*segments)) == split(0, len(symbols))


def test_long_worst_case_inputs_avoid_quadratic_runtime():
    interleaved = (
        np.column_stack([np.arange(1, 20_001), np.arange(20_000)])
        .ravel()
        .astype(np.int32)
    )
    assert (
        len(
            find_stable_segments(
                interleaved, lengths_to_offsets([len(interleaved)]), 12
            )[0]
        )
        == 0
    )
    n = 200_000
    assert detect_runs([0] * n + [1, 1] + [0] * n) == [(0, n, 1), (n + 2, n, 1)]
    assert detect_runs([*range(n), *range(n), 0]) == [(0, 2 * n + 1, n)]


def test_collapses_run_to_one_period_and_preserves_other_whitespace(spark):
    text = " Sing:\n" + "la di\tda " * 5 + "la\n\nend "
    collapsed_df = collapse_runs(create_docs_df(spark, [(1, text)]))
    row = collapsed_df.first()
    assert (row.n_words, row.runs, row.n_removed) == (18, [(1, 16, 3)], 13)
    assert row.kept == " Sing:\nla di\tda\n\nend "
    assert_extra_columns_preserved(collapsed_df, "kept")
    assert "Exchange" not in get_executed_plan(collapsed_df)


def test_report_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 700) + " "
    docs = [
        *generate_edge_case_docs(long_words=2000),
        (600, passage * 3),
        (601, "a " * 11),
        (602, "a A " * 6),
    ]
    docs += [(603, "x " * 12 + "y z " * 6), (604, ("ha " * 13 + "ho ") * 2)]
    expected = [summarize_periodic_runs(*doc) for doc in docs]
    assert_rows(queries.periodic_run_report(create_docs_df(spark, docs)), expected)


def test_empty_or_blank_input_has_no_runs(spark):
    for docs in ([], [(1, None), (2, " ")]):
        report_df = queries.periodic_run_report(create_docs_df(spark, docs))
        assert_rows(report_df, [summarize_periodic_runs(*doc) for doc in docs])


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_docs):
    report_df = queries.periodic_run_report(
        queries.read_table(spark, sample_dir, "documents")
    )
    assert_rows(report_df, [summarize_periodic_runs(*doc) for doc in sample_docs])
