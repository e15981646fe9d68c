import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from marketspark.definitions import build_definition_sql
from marketspark.llm import queries
from marketspark.llm.lexical import Bm25, search
from marketspark.llm.range_maxima import PostingLists, TopKHits, search_shard
from tests import support
from tests.llm.brute_force import rank_documents_bm25
from tests.llm.corpora import generate_edge_case_docs, create_docs_df, generate_text
from tests.support import assert_rows

QUERIES = "query_id long, text string"
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def run_search(spark, query_rows, docs, *args, **options):
    return search(
        create_docs_df(spark, query_rows, QUERIES),
        create_docs_df(spark, docs),
        *args,
        **options,
    )


def search_top_k(impacts: np.ndarray, k: int) -> tuple[list, int]:
    """Query a term-document matrix with all its terms; return the hits and the number scored."""
    terms, docs = np.nonzero(impacts)
    posting_counts, (n_terms, n_docs) = np.count_nonzero(impacts, axis=1), impacts.shape
    index = PostingLists(posting_counts, docs, impacts[terms, docs], n_docs)
    top_hits = TopKHits(1, k)
    n_scored = search_shard(
        index, np.arange(n_docs), np.arange(n_terms), np.array([0, n_terms]), top_hits
    )
    return list(zip(top_hits.doc_ids, top_hits.scores)), n_scored


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=70),
        elements=st.integers(0, 3),
    ),
    st.integers(1, 6),
)
def test_interval_splitting_matches_exhaustive_scoring(impacts, k):
    ranked = sorted(enumerate(impacts.sum(axis=0)), key=lambda hit: -hit[1])
    assert search_top_k(impacts, k)[0] == [hit for hit in ranked[:k] if hit[1]]


def test_prunes_documents_matching_only_a_common_term():
    rng = np.random.default_rng(0)
    impacts = np.stack([rng.integers(1, 10, 50_000), np.zeros(50_000, int)])
    impacts[1, rng.choice(50_000, 40, replace=False)] = rng.integers(100, 200, 40)
    hits, n_scored = search_top_k(impacts, 10)
    assert [score for _, score in hits] == sorted(impacts.sum(axis=0))[:-11:-1]
    assert n_scored < 200


@pytest.mark.parametrize(
    ("k", "scoring", "block_bytes", "session"),
    [
        (50, (20, 50), 10**6, {}),
        (3, (12, 75), 10**6, SMALL_ARROW_BATCH_CONF),
        (5, (0, 0), 900, SMALL_ARROW_BATCH_CONF),
    ],
    ids=["one shard", "many shards", "many blocks"],
)
def test_ranking_matches_brute_force_on_edge_cases(
    spark, k, scoring, block_bytes, session
):
    rng = random.Random(1)
    docs = [*generate_edge_case_docs(), (900, "A-b_c'D É é 42x"), (901, "ka " * 9000)]
    query_rows = [
        (query_id, generate_text(rng, rng.randint(1, 30))) for query_id in range(20)
    ]
    query_rows += [
        (20, "a.B,é"),
        (21, "É"),
        (22, "TWO two"),
        (22, "ab"),
        (23, docs[0][1] * 40),
    ]
    query_rows += [
        (24, None),
        (25, ""),
        (26, "?!"),
        (27, "unheard"),
        (None, "two"),
        query_rows[0],
    ]
    with support.settings(spark, session):
        hits_df = run_search(
            spark, query_rows, docs, k, Bm25(*scoring), block_bytes=block_bytes
        )
    assert sorted(map(tuple, hits_df.collect())) == sorted(
        rank_documents_bm25(query_rows, docs, k, *scoring)
    )


def test_ties_among_many_duplicates_break_by_lowest_id(spark):
    rng = random.Random(2)
    docs = [
        (i, "rare copy" if i % 3 else generate_text(rng, 5))
        for i in rng.sample(range(9000), 9000)
    ]
    query_rows = [(1, "rare ka")]
    assert_rows(
        run_search(spark, query_rows, docs, 700),
        rank_documents_bm25(query_rows, docs, 700),
    )


def test_returns_no_hits_without_queries_documents_or_terms(spark):
    single_row = [(1, "word")]
    for query_rows, docs in [
        ([], single_row),
        (single_row, []),
        (single_row, [(1, None), (2, "...")]),
    ]:
        assert_rows(run_search(spark, query_rows, docs), [])


def test_length_normalization_avoids_int64_overflow_on_large_corpus():
    assert list(Bm25().norms(np.array([4_000_000]), 10**12, 10**15)) == [200_050]


def test_query_matches_sql_definition(spark, sample_dir, sample_tables):
    expected = sample_tables.sql(build_definition_sql("benchmark_search")).fetchall()
    hits_df = queries.benchmark_search(spark, sample_dir)
    assert hits_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, hits_df.collect())) == sorted(expected)
