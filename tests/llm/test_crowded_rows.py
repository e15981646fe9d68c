"""Tests for data skew, where exact duplicates of a row (including its ID) dominate a table."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marketspark.llm import census
from marketspark.llm.frames import GROUPS_PER_TASK, dealt, explode_repeats
from marketspark.llm.jaccard import find_near_duplicates
from marketspark.llm.relative_lz import remove_copied_passages
from marketspark.llm.suffix_array import remove_repeated_bytes
from marketspark.sources.workspace import ScratchTables
from tests.llm.brute_force import (
    cluster_by_jaccard,
    without_copied_words,
    without_repeated_bytes,
)
from tests.llm.corpora import create_docs_df, apply_random_edits, generate_text
from tests.support import assert_rows, frame


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(census, "BLOCK_BYTES", 2000)


def make_heavily_duplicated_docs() -> list[tuple]:
    """Build heavily duplicated rows with and without near-duplicates, IDs and text."""
    rng = random.Random(0)
    shared_text = generate_text(rng, 120)
    isolated_text = generate_text(rng, 60)
    hot_rows = [
        (5, shared_text),
        (6, isolated_text),
        (None, shared_text),
        (None, None),
        (7, ""),
    ]
    other_rows = [
        (2, apply_random_edits(rng, shared_text, 1)),
        (9, shared_text),
        (5, generate_text(rng, 30)),
        *[(3, "a b")] * 2,
    ]
    return hot_rows * 40 + other_rows


def test_collapses_only_duplicates_that_exceed_block_size(spark, small_blocks):
    hot_row = (1, 0, b"ab")
    null_id_row = (None, 0, b"")
    rare_row = (2, 0, b"c")
    long_row = (3, 0, b"d" * 3000)
    rows = [*[hot_row, null_id_row] * 50, rare_row, rare_row, long_row]
    with ScratchTables() as scratch:
        docs_df = frame(spark, "doc_id long, version long, text binary", rows)
        collapsed_df, n_bytes = census.collapse_skewed_duplicates(docs_df, scratch)
        assert_rows(
            collapsed_df,
            [
                (*hot_row, 50),
                (*null_id_row, 50),
                (*rare_row, 1),
                (*rare_row, 1),
                (*long_row, 1),
            ],
        )
    assert 3000 < n_bytes < 4000


def test_every_duplicate_is_returned_and_counted_as_a_link(spark, small_blocks):
    docs = make_heavily_duplicated_docs()
    assert_rows(
        find_near_duplicates(create_docs_df(spark, docs), count_links=True),
        cluster_by_jaccard(docs),
    )


def test_substring_deduplication_is_consistent_across_duplicate_rows(
    spark, small_blocks
):
    docs = make_heavily_duplicated_docs()
    word_counts_df = remove_copied_passages(create_docs_df(spark, docs)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert_rows(word_counts_df, [row[:3] for row in without_copied_words(docs)])
    deduped_df = remove_repeated_bytes(
        create_docs_df(spark, docs), whole_characters=False
    )
    actual_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"
    )
    assert_rows(actual_df, without_repeated_bytes(docs))


def test_explode_repeats_spreads_hot_row_across_partitions(spark):
    repeat_counts = [(1, 1), (2, 1 << 16), (3, (1 << 16) + 1), (None, 3_000_000)]
    exploded_df = explode_repeats(
        frame(spark, "doc_id long, repeats long", repeat_counts)
    )
    assert_rows(exploded_df.groupBy("doc_id").count(), repeat_counts)
    partition_counts_df = exploded_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1_000_000


def test_partition_count_scales_with_group_count(spark):
    partitioned_df = dealt(spark.range(10_000), ["id"], 40 * GROUPS_PER_TASK)
    assert partitioned_df.select(spark_partition_id()).distinct().count() == 40
