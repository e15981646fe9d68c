import math
import random
import re

import pytest
from pyspark.errors import PythonException

from marketspark.definitions import build_definition_sql
from marketspark.llm import queries
from marketspark.llm.search import search_top_k
from marketspark.session import get_shuffle_partitions
from tests.llm.corpora import create_docs_df
from tests.support import assert_rows, get_executed_plan

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(query_rows, corpus, k):
    def quantized_dot(a, b):
        return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b))

    rows = []
    for query_id, query in query_rows:
        hits = sorted(
            (-quantized_dot(query, vector), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(hits[:k], 1)
        ]
    return rows


def search(spark, query_rows, corpus, k=10, **options):
    return search_top_k(
        *(create_docs_df(spark, rows, VECTORS_SCHEMA) for rows in (query_rows, corpus)),
        k,
        **options,
    )


@pytest.mark.parametrize(
    ("n_queries", "n_rows", "options"),
    [
        (300, 600, {"block_components": 200, "fan_in": 3}),
        (300, 600, {}),
        (3, 40_000, {}),
    ],
    ids=["many shards", "query tiles", "candidate tiles"],
)
def test_ties_break_by_lowest_id_regardless_of_partitioning(
    spark, n_queries, n_rows, options
):
    rng = random.Random(0)
    corpus = [
        (i, rng.choices([-0.3, 0.0, 0.5], k=4))
        for i in rng.sample(range(n_rows), n_rows)
    ]
    query_rows = corpus[:n_queries]
    assert_rows(
        search(spark, query_rows, corpus, **options),
        brute_force_top_k(query_rows, corpus, 10),
    )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [-0.0001]), (3, [])]
    valid_rows += [(4, [1e6 + 0.001, 3.0]), (5, [1e6 + 0.003] * 3)]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [*valid_rows, *invalid_rows, valid_rows[0], (1, [9.0, 9.0])]
    assert sorted(map(tuple, search(spark, rows, rows).collect())) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_scores_are_exact_within_int64_and_raise_on_overflow(spark):
    rows = [(1, [2e6, 1.0]), (2, [2e6, 0.001]), (3, [2e6, 0.002])]
    assert sorted(
        map(tuple, search(spark, rows[:1], rows).collect())
    ) == brute_force_top_k(rows[:1], rows, 10)
    for overflow_rows in ([(1, [1e7]), (2, [1e7])], [(1, [0.0]), (2, [-1e30])]):
        with pytest.raises(PythonException, match="does not fit into 64 bits"):
            search(spark, overflow_rows[:1], overflow_rows).collect()


def test_returns_no_hits_without_queries_or_candidates(spark):
    single_row = [(1, [1.0])]
    for query_rows, corpus in [
        ([], []),
        (single_row, []),
        ([], single_row),
        (single_row, single_row),
    ]:
        assert_rows(search(spark, query_rows, corpus), [])


def test_partition_count_exceeds_session_default_for_many_blocks_and_shards(spark):
    rows = [(i, [1.0]) for i in range(300)]
    plan = get_executed_plan(search(spark, rows, rows, block_components=20))
    (n_partitions,) = re.findall(
        r"hashpartitioning\(block#\w+, shard#\w+, (\d+)\)", plan
    )
    assert int(n_partitions) > 4 * get_shuffle_partitions(spark)


def test_query_matches_sql_definition(spark, sample_dir, sample_tables):
    expected = sample_tables.sql(build_definition_sql("nearest_embeddings")).fetchall()
    assert_rows(queries.nearest_embeddings(spark, sample_dir), expected)


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_tables):
    corpus = sample_tables.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    query_rows = [row for row in corpus if row[0] % 100 == 0]
    assert_rows(
        queries.nearest_embeddings(spark, sample_dir),
        brute_force_top_k(query_rows, corpus, 10),
    )
