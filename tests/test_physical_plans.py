"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, spark_partition_id

from marketspark.operators.joins import lookup_join
from marketspark.plans import orders, places, products, sellers
from marketspark.reports import (
    assortment,
    delivery,
    profitability,
    quality,
    satisfaction,
)
from tests.support import get_executed_plan, create_market, settings


def get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"/(\w+)\.parquet\]", plan))


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    "build",
    [
        orders.training,
        orders.distance,
        places.route_distance,
        products.economics,
        sellers.economics,
        assortment.sales_cube,
        delivery.open_orders,
        delivery.state_lanes,
        quality.integrity_audit,
        satisfaction.repeat_purchases,
        satisfaction.words_by_score,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    sample, as_on_a_cluster, build
):
    assert not re.search("Python|Cartesian|Broadcast", get_executed_plan(build(sample)))


@pytest.mark.parametrize(
    "build", [sellers.economics, products.economics, orders.training]
)
def test_wide_tables_scan_each_input_once_and_prune_comment_column(sample, build):
    plan = get_executed_plan(build(sample))
    tables = get_scanned_tables(plan)
    assert "order_reviews" in tables and len(tables) == len(set(tables))
    assert "review_comment_message" not in plan


def test_order_training_with_distance_scans_each_input_once(sample, as_on_a_cluster):
    df = orders.training(sample, with_distance=True)
    df.collect()
    plan = get_executed_plan(df).partition("== Initial Plan ==")[0]
    assert len(get_scanned_tables(plan)) == len(set(get_scanned_tables(plan))) == 6
    assert "IsNotNull(order_delivered_customer_date)" in plan
    assert "review_comment_message" not in plan


def test_seller_site_join_spreads_skewed_seller_across_partitions(
    spark, as_on_a_cluster
):
    market = create_market(
        spark,
        sellers=[("chain", prefix) for prefix in range(2000)],
        geolocation=[(prefix, 0.0, prefix / 100) for prefix in range(2000)],
    )
    columns = [
        "id AS order_id",
        "'chain' AS seller_id",
        "0d AS customer_lat",
        "0d AS customer_lng",
    ]
    joined_df = places.join_seller_sites(market, spark.range(500).selectExpr(*columns))
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 400_000


def test_order_training_with_distance_needs_at_most_twelve_shuffles(
    sample, as_on_a_cluster
):
    plan = get_executed_plan(orders.training(sample, with_distance=True))
    assert plan.count("Exchange") <= 12 and len(get_scanned_tables(plan)) == 6
    assert "Generate" not in plan, "no seller is copied"


def test_status_filter_is_pushed_down(sample):
    plan = get_executed_plan(orders.wait_time(sample))
    assert re.search(r"PushedFilters: \[[^]]*\(order_status,delivered\)", plan)


def test_top_products_applies_group_limit_before_shuffle(sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(profitability.top_products(sample)),
    )


def test_aqe_skew_optimization_applies_to_lookup_join_but_not_plain_join(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    skewed_df = skewed_df.withColumn("payload", sha2(col("id").cast("string"), 256))
    counts_df = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    cases = [
        (skewed_df.join(counts_df, "key"), False),
        (lookup_join(skewed_df, counts_df, "key"), True),
    ]
    with settings(spark, skew_join_conf):
        for joined_df, expect_skew_join in cases:
            result = joined_df.agg(F.max("payload"), F.sum("count"))
            result.collect()
            assert ("skew=true" in get_executed_plan(result)) == expect_skew_join
