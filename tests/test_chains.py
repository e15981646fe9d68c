"""Distance tests for chain sellers (sellers with many locations), using synthetic data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marketspark.plans import places
from marketspark.registry import QUERIES
from tests.awkward_market import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    get_executed_plan,
    create_market,
    run_concurrently,
    write_market,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_chains_with_duplicate_and_ungeocoded_listings_match_definitions(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    seller_prefixes = {
        "s0": [*range(300), *range(0, 300, 7)],
        "s1": range(20),
        "s2": range(900, 940),
    }
    tables["sellers"] += [
        (seller, prefix)
        for seller, prefixes in seller_prefixes.items()
        for prefix in prefixes
    ]
    tables["geolocation"] += [
        (prefix, prefix / 9, -prefix / 4) for prefix in range(15, 250)
    ]
    data_dir = write_market(tmp_path, **tables)

    def check_query(name: str) -> None:
        assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)

    query_names = ["order_distance", "order_training_distance", "pair_distance"]
    for future in run_concurrently(check_query, query_names).values():
        future.result()


def test_chain_distances_are_computed_once_per_location_without_skew(
    spark, monkeypatch
):
    market = create_market(
        spark,
        sellers=[("shop", 0), *(("chain", prefix) for prefix in range(2000))],
        geolocation=[(prefix, 0.0, prefix / 100) for prefix in range(2000)],
        customers=[(f"c{n}", n) for n in range(200)],
        orders=[(f"o{n}", f"c{n % 200}") for n in range(3000)],
        order_items=[
            (f"o{n}", "p", seller) for n in range(3000) for seller in ("shop", "chain")
        ],
    )
    joined_dfs = []
    original_salted_join = places.salted_join

    def salted_join_spy(*args):
        joined_dfs.append(original_salted_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(places, "salted_join", salted_join_spy)
    shipments_df = market.items("order_id", "seller_id")
    legs_df = places.build_shipment_legs(
        market, shipments_df, market.orders("order_id", "customer_id")
    )
    assert legs_df.agg(F.count("*"), F.sum("listings")).first() == (6000, 3000 * 2001)
    partition_sizes = [
        count
        for _, count in joined_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 200 * 2000
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_route_distance_does_not_replicate_non_chain_sellers(sample):
    assert "Generate" not in get_executed_plan(places.route_distance(sample))


def test_partition_size_stays_bounded_as_orders_grow(spark, monkeypatch):
    monkeypatch.setattr(places, "STOPS_PER_TASK", 400)
    ids = [str(i) for i in range(4000)]
    market = create_market(
        spark,
        orders=[(order_id, "c") for order_id in ids],
        order_items=[(order_id, "p", "s") for order_id in ids],
    )
    shipments_df = market.items("order_id", "seller_id")
    legs_df = places.build_shipment_legs(
        market, shipments_df, market.orders("order_id", "customer_id")
    )
    rows = legs_df.selectExpr("spark_partition_id() AS task", "is_first").collect()
    assert len(rows) == 4000 and max(Counter(rows).values()) <= 400
