"""Tests for bucketing orders, items and reviews by order ID."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from marketspark import Marketplace
from marketspark.jobs.feature_build import FeatureBuild
from marketspark.plans import orders, products, sellers
from marketspark.sources.buckets import OrderBuckets
from marketspark.sources.csv_exports import CsvExports
from marketspark.sources.tables import Table
from tests.support import (
    assert_matches_definition,
    assert_rows,
    get_executed_plan,
    create_market,
    write_files,
)


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange \w+\((\w+)", get_executed_plan(df))


@pytest.fixture(scope="module")
def stored(spark, sample, tmp_path_factory) -> Path:
    bucket_dir = tmp_path_factory.mktemp("by order's id")
    OrderBuckets(spark, str(bucket_dir)).store(sample, 5)
    return bucket_dir


def test_order_training_uses_bucketed_joins_without_shuffle(spark, sample_dir, stored):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = orders.training(
        OrderBuckets(new_session, str(stored)).open(Marketplace.from_frames())
    )
    plan = get_executed_plan(df)
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 3
    assert_matches_definition(df, "order_training", sample_dir)
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("party", [sellers, products])
def test_seller_and_product_economics_shuffle_only_aggregates(
    spark, sample, sample_dir, stored, as_on_a_cluster, party
):
    df = party.economics(OrderBuckets(spark, str(stored)).open(sample))
    assert (
        len(get_shuffle_keys(df)) <= len(get_shuffle_keys(party.economics(sample))) - 5
    )
    assert "order_id" not in get_shuffle_keys(df)
    assert_matches_definition(df, df.columns[0].replace("id", "economics"), sample_dir)


def test_each_bucket_is_one_sorted_file(stored):
    files = list(stored.glob("*/buckets/order_items/*.parquet"))
    ids_per_file = [
        pq.read_table(file)["order_id"].drop_null().to_pylist() for file in files
    ]
    assert len(files) == 5 and all(ids == sorted(ids) for ids in ids_per_file)


def test_failed_write_preserves_existing_tables(spark, tmp_path):
    buckets = OrderBuckets(spark, str(tmp_path))
    market = create_market(spark, orders=[("old",)])
    buckets.store(market, 2)
    new_market = create_market(spark, orders=[("new",)], order_reviews=[("r", "new")])
    invalid_df = new_market.reviews().withColumn(
        "review_score", col("review_id").cast("int")
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        buckets.store(new_market.replacing(order_reviews=invalid_df), 2)
    assert_rows(buckets.open(market).orders("order_id"), [("old",)])


def test_feature_build_reuses_buckets_across_runs(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"order_reviews.csv": "review_id,order_id\nr,o\n"}
    )
    for _ in range(2):
        FeatureBuild(
            CsvExports(spark, input_dir), f"{tmp_path}/out", in_buckets=True
        ).run()
    assert len(list(tmp_path.glob("out/by_order/*/buckets"))) == 1
    output_df = Table(spark, f"{tmp_path}/out/review_training").read()
    assert_rows(output_df, [("r", "o", 0, None, None)])
