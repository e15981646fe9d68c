"""Check that each query with a SQL definition matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketspark.definitions import has_definition
from marketspark.registry import QUERIES
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_definition,
    run_sql_definition,
    settings,
)

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]
CONF_BY_DATASET = {"sample_dir": {}, "awkward_dir": CLUSTER_LIKE_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark):
    """Check the selected queries on one dataset and return completed futures by query name.

    Queries run concurrently because small inputs leave most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def check_query(name: str) -> None:
        assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)

    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_its_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("market", ["sample_dir", "awkward_dir"])
def test_sql_definitions_return_non_empty_results(request, market):
    data_dir = request.getfixturevalue(market)
    assert [
        name
        for name in QUERIES_WITH_DEFINITIONS
        if run_sql_definition(name, data_dir).empty
    ] == []
