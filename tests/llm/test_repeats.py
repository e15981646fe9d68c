"""Tests for word- and byte-level substring deduplication and their shared partitioning logic."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketspark.definitions import build_definition_sql
from marketspark.llm import queries
from marketspark.llm.relative_lz import long_factors, remove_copied_passages
from marketspark.llm.repeats import find_anchor_runs
from marketspark.llm.suffix_array import (
    permuted_lcp,
    remove_repeated_bytes,
    build_suffix_array,
)
from marketspark.llm.units import Bytes, Words
from tests.llm.brute_force import without_copied_words, without_repeated_bytes
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_edge_case_docs,
    create_docs_df,
    generate_text,
    sha256,
    split_words,
)
from tests.support import assert_rows


def build_units(unit_cls, texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    return unit_cls(data, np.cumsum([0, *(len(text.encode()) for text in texts)]))


def assert_words_removed(spark, docs, window=13, **options):
    deduped_df = remove_copied_passages(create_docs_df(spark, docs), window, **options)
    rows = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.kept)))
        for r in deduped_df.collect()
    ]
    assert sorted(rows, key=str) == sorted(without_copied_words(docs, window), key=str)
    return deduped_df


def assert_bytes_removed(spark, docs, length=100, **options):
    deduped_df = remove_repeated_bytes(
        create_docs_df(spark, docs), length, whole_characters=False, **options
    )
    actual_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"
    )
    assert_rows(actual_df, without_repeated_bytes(docs, length))
    return deduped_df


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4))
def test_suffix_array_and_lcp_match_naive_sort(symbols, n_repeats):
    text = [*symbols * n_repeats, 0]
    suffix_array = build_suffix_array(np.array(text, np.int32))
    assert list(suffix_array) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert list(permuted_lcp(np.array(text, np.int32), suffix_array)[suffix_array]) == [
        0,
        *expected_lcp,
    ]


def test_batched_suffix_sort_matches_naive_sort_on_long_small_alphabet_text():
    symbols = bytes(
        [*random.Random(0).choices([1, 2, 5, 200], [4, 3, 2, 1], k=40_000), 0]
    )
    suffix_array = build_suffix_array(np.frombuffer(symbols, np.uint8).astype(np.int32))
    assert list(suffix_array) == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + 99]
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=30), max_size=4), st.integers(1, 6))
def test_identical_windows_share_an_anchor_but_not_a_run(texts, anchor_length):
    units = build_units(Bytes, texts)
    anchor_by_window = {}
    (starts, ends), anchors = find_anchor_runs(units, 6, anchor_length)
    assert (ends - starts).sum() == sum(max(0, len(text) - 5) for text in texts)
    for start, end, anchor in zip(starts, ends, anchors):
        windows = [units.data[pos : pos + 6].tobytes() for pos in range(start, end)]
        assert len(set(windows)) == len(windows)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )


def test_window_crossing_factor_boundary_starts_new_factor():
    block = build_units(Words, ["a b c d", "c d e", "a b c d e f"])
    starts, ends = long_factors(block, np.array([1, 2, 3]), 3)
    assert list(zip(starts - 7, ends - 7)) == [(0, 4), (2, 5)]


@pytest.mark.parametrize(
    "options", [{}, {"shard_words": 300}], ids=["whole", "split owners"]
)
def test_removes_copied_passages_from_edge_case_docs(spark, as_on_a_cluster, options):
    assert_extra_columns_preserved(
        assert_words_removed(spark, generate_edge_case_docs(), **options), "kept"
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 2000}], ids=["whole", "split owners"]
)
def test_removes_repeated_bytes_from_edge_case_docs(spark, as_on_a_cluster, options):
    assert_extra_columns_preserved(
        assert_bytes_removed(spark, generate_edge_case_docs(), **options), "kept"
    )


def test_handles_hot_anchors_from_small_alphabet(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 120)))) for i in range(40)]
    assert_words_removed(spark, docs, 10, shard_words=100)
    assert_bytes_removed(spark, docs, 20, shard_bytes=200)


def test_empty_input_returns_no_rows(spark):
    assert_words_removed(spark, [])
    assert_bytes_removed(spark, [])


def test_byte_removal_respects_utf8_character_boundaries(spark):
    # Both accented characters have the same UTF-8 lead byte, so the match ends mid-character.
    common_prefix = generate_text(random.Random(2), 40)
    docs_df = create_docs_df(
        spark, [(1, f"{common_prefix}é one"), (2, f"{common_prefix}è two")]
    )
    assert_rows(
        remove_repeated_bytes(docs_df).select("kept"),
        [(f"{common_prefix}é one",), (" two",)],
    )


def test_queries_match_brute_force_on_sample_corpus(spark, sample_dir, sample_docs):
    for query, reference_fn in [
        (queries.copied_passages, without_copied_words),
        (queries.repeated_bytes, without_repeated_bytes),
    ]:
        expected = [(*row[:-1], sha256(row[-1])) for row in reference_fn(sample_docs)]
        assert 0 < sum(row[2] > 0 for row in expected) < len(expected) / 2
        assert_rows(query(spark, sample_dir), expected)


def test_copied_passages_query_matches_sql_definition(spark, sample_dir, sample_tables):
    expected = sample_tables.sql(build_definition_sql("copied_passages")).fetchall()
    assert_rows(queries.copied_passages(spark, sample_dir), expected)
