import random

import numpy as np
import pytest

from marketspark.definitions import build_definition_sql
from marketspark.llm import jaccard, queries
from marketspark.llm.jaccard import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicates,
)
from marketspark.llm.overlaps import count_overlaps
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_edge_case_docs,
    create_docs_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows, frame


def make_near_duplicates() -> list[tuple]:
    """Build edited variants of one text, many near the similarity threshold, some edited again."""
    rng = random.Random(1)
    base_text = generate_text(rng, 130)
    texts = [apply_random_edits(rng, base_text, i % 5) for i in range(90)]
    return list(
        enumerate(
            texts + [apply_random_edits(rng, text, 1) for text in texts[:40]], 1000
        )
    )


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = (rng.random((200, 900)) < rng.random(900) ** 6).astype(int)
    left, right = slice(0, 120), slice(90, 200)
    assert (
        count_overlaps(*np.nonzero(matrix), left, right)
        == matrix[left] @ matrix[right].T
    ).all()


def test_edge_cases_and_multi_tile_group_match_brute_force(spark, as_on_a_cluster):
    docs = generate_edge_case_docs() + make_near_duplicates()
    clusters_df = find_near_duplicates(
        create_docs_df(spark, docs), size=BlockSize(16), count_links=True
    )
    assert_rows(clusters_df, cluster_by_jaccard(docs))


def test_mixed_size_sets_sharing_many_groups_match_brute_force(spark):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuv"
    docs = [(i, " ".join(rng.sample(letters, rng.randint(1, 20)))) for i in range(150)]
    docs_df = create_docs_df(spark, docs)
    expected = cluster_by_jaccard(docs, 1, 60)
    assert_rows(find_near_duplicates(docs_df, 1, 0.6, count_links=True), expected)
    assert_rows(
        find_near_duplicates(docs_df, 1, 0.6, BlockSize(8)),
        [row[:3] for row in expected],
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_text(n_shingles):
        return " ".join(f"w{i}" for i in range(n_shingles + 4))

    docs = [
        (4, make_text(125)),
        (3, make_text(100)),
        (2, make_text(80)),
        (1, make_text(63)),
    ]
    expected = [(4, 125, 2, 1), (3, 100, 2, 2), (2, 80, 2, 1), (1, 63, 1, 0)]
    assert_rows(
        find_near_duplicates(create_docs_df(spark, docs), count_links=True), expected
    )


def test_tile_pruning_preserves_connected_components(spark):
    # Synthetic data: large groups of near-duplicates, connected by chains in which only
    # adjacent texts match, at exactly the threshold. One chain has a gap.
    def make_text(start: int) -> str:
        return " ".join(f"w{i}" for i in range(start, start + 49))

    chain = [make_text(5 * step) for step in range(60) if step != 40]
    near_duplicates = [
        f"{make_text(5 * step)} x{variant}"
        for step in (0, 9, 11, 30, 59)
        for variant in range(80)
    ]
    texts = chain + near_duplicates
    random.Random(3).shuffle(texts)
    docs = list(enumerate(texts))
    expected = [row[:3] for row in cluster_by_jaccard(docs)]
    assert len({component for *_, component in expected}) == 2
    assert_rows(
        find_near_duplicates(create_docs_df(spark, docs), size=BlockSize(8)), expected
    )


@pytest.mark.parametrize(
    "size", [BlockSize(), BlockSize(8)], ids=["one block", "skipped tiles"]
)
def test_deduplication_keeps_one_row_per_cluster(spark, size):
    docs = generate_edge_case_docs() + make_near_duplicates()
    representatives = {
        row
        for row, assignment in zip(docs, cluster_by_jaccard(docs))
        if assignment[0] == assignment[2]
    }
    deduped_df = drop_near_duplicates(create_docs_df(spark, docs), size=size)
    assert_rows(deduped_df.select("doc_id", "text"), representatives)
    assert_extra_columns_preserved(deduped_df)


def test_deduplication_tie_break_is_independent_of_input_order(spark):
    rows = [(1, "same", "news"), (1, "same", "blog")]
    schema = "doc_id long, text string, s string"
    for input_rows in (rows, rows[::-1]):
        assert_rows(drop_near_duplicates(frame(spark, schema, input_rows)), rows[1:])


def test_shuffle_size_scales_linearly_with_cluster_size(spark, monkeypatch):
    shuffled_row_counts = []
    original_map_groups = jaccard.map_groups

    def map_groups_spy(tiles_df, *args):
        shuffled_row_counts[-1] += tiles_df.count()
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    common_prefix = " ".join(f"w{i}" for i in range(30))
    for n_copies in (4000, 32_000):
        shuffled_row_counts.append(0)
        docs_df = spark.range(n_copies).selectExpr(
            "id AS doc_id", f"'{common_prefix} ' || id AS text"
        )
        assert_rows(
            find_near_duplicates(docs_df).groupBy("component_id").count(),
            [(0, n_copies)],
        )
        assert n_copies <= shuffled_row_counts[-1] < 2.5 * n_copies


def test_empty_input_returns_no_clusters(spark):
    assert_rows(find_near_duplicates(create_docs_df(spark, [])), [])


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(create_docs_df(spark, []), threshold=0)


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_docs):
    expected = [row[:3] for row in cluster_by_jaccard(sample_docs)]
    assert_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_query_matches_sql_definition(spark, sample_dir, sample_tables):
    expected = sample_tables.sql(
        build_definition_sql("near_duplicate_classes")
    ).fetchall()
    assert_rows(queries.near_duplicate_classes(spark, sample_dir), expected)
