"""Queries that build the feature tables from a directory of Parquet input tables.

Queries that accept ``output_dir`` also write their result there, to a table named after the query.
A rerun overwrites the entire table. If ``output_dir`` is omitted, the shared directory is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators.mergeable import mean_of_largest
from marketspark.plans import categories, customers, orders, places, products, sellers
from marketspark.sources.buckets import OrderBuckets
from marketspark.sources.catalog import Marketplace
from marketspark.sources.tables import publish
from marketspark.sources.workspace import result_folder


def order_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual wait time, expected wait time and delay per delivered order."""
    return orders.wait_time(Marketplace.from_parquet(spark, data_dir))


def order_wait_time_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual wait time, expected wait time and delay per order, regardless of status."""
    return orders.wait_time(
        Marketplace.from_parquet(spark, data_dir), delivered_only=False
    )


def order_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and the five-star and one-star flags for each review."""
    return orders.review_score(Marketplace.from_parquet(spark, data_dir))


def order_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit count per order."""
    return orders.item_count(Marketplace.from_parquet(spark, data_dir))


def order_seller_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct seller count per order."""
    return orders.seller_count(Marketplace.from_parquet(spark, data_dir))


def order_price_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total price and freight per order."""
    return orders.price_and_freight(Marketplace.from_parquet(spark, data_dir))


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit count, seller count, total price and freight per order."""
    return orders.item_totals(Marketplace.from_parquet(spark, data_dir))


def order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean seller-to-customer distance per order, in km."""
    return orders.distance(Marketplace.from_parquet(spark, data_dir))


def order_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for delivered orders."""
    df = orders.training(Marketplace.from_parquet(spark, data_dir))
    return publish(df, "order_training", data_dir, output_dir)


def order_training_bucketed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket orders, items and reviews, then write the feature table using co-located joins."""
    bucket_dir = result_folder(spark, "order_buckets", data_dir, output_dir)
    market = OrderBuckets(spark, bucket_dir).store(
        Marketplace.from_parquet(spark, data_dir)
    )
    return publish(
        orders.training(market), "order_training_bucketed", data_dir, output_dir
    )


def order_training_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for all orders with a delivery date, even if later canceled."""
    df = orders.training(
        Marketplace.from_parquet(spark, data_dir), delivered_only=False
    )
    return publish(df, "order_training_all", data_dir, output_dir)


def order_training_distance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for delivered orders, including seller-to-customer distance."""
    df = orders.training(Marketplace.from_parquet(spark, data_dir), with_distance=True)
    return publish(df, "order_training_distance", data_dir, output_dir)


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each zip prefix."""
    return places.zip_centroids(Marketplace.from_parquet(spark, data_dir))


def pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance for each seller-customer zip prefix pair that appears in an order."""
    return places.route_distance(Marketplace.from_parquet(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes and English category of each product with a translated category."""
    return products.features(Marketplace.from_parquet(spark, data_dir))


def product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean unit price per sold product."""
    return products.price(Marketplace.from_parquet(spark, data_dir))


def product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and unit counts per sold product."""
    return products.quantity(Marketplace.from_parquet(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per sold product."""
    return products.sales(Marketplace.from_parquet(spark, data_dir))


def product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price, order count, unit count and sales per sold product."""
    return products.volume(Marketplace.from_parquet(spark, data_dir))


def product_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wait time of delivered orders per product."""
    return products.wait_time(Marketplace.from_parquet(spark, data_dir))


def product_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star rating shares and mean score per reviewed product."""
    return products.review_score(Marketplace.from_parquet(spark, data_dir))


def product_review_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star rating shares, mean score and negative review cost per reviewed product."""
    return products.review_cost(Marketplace.from_parquet(spark, data_dir))


def product_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product feature table."""
    df = products.training(Marketplace.from_parquet(spark, data_dir))
    return publish(df, "product_training", data_dir, output_dir)


def product_economics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product feature table with the platform's commission, review cost and profit."""
    df = products.economics(Marketplace.from_parquet(spark, data_dir))
    return publish(df, "product_economics", data_dir, output_dir)


def category_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mean product metrics and total units sold per category."""
    df = categories.summary(
        products.economics(Marketplace.from_parquet(spark, data_dir))
    )
    return publish(df, "category_summary", data_dir, output_dir)


def category_summary_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write median product metrics and total units sold per category."""
    economics = products.economics(Marketplace.from_parquet(spark, data_dir))
    df = categories.summary(economics, "median")
    return publish(df, "category_summary_median", data_dir, output_dir)


def category_summary_aggregates(
    spark: SparkSession,
    data_dir: str,
    aggregates: Sequence[str] = ("sum", "min", "max", "std", "var", "count", "nunique"),
) -> DataFrame:
    """Return the requested summary statistics of the product metrics per category."""
    economics = products.economics(Marketplace.from_parquet(spark, data_dir))
    return categories.summaries(economics, aggregates)


def category_summary_leaders(
    spark: SparkSession, data_dir: str, n_leaders: int = 10
) -> DataFrame:
    """Return the mean of the top ``n_leaders`` values of each product metric per category."""
    economics = products.economics(Marketplace.from_parquet(spark, data_dir))
    return categories.summary(economics, mean_of_largest(n_leaders))


def seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations (city and state) of each seller."""
    return sellers.features(Marketplace.from_parquet(spark, data_dir))


def seller_delay_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean carrier handoff delay and mean customer wait time per seller."""
    return sellers.delay_and_wait(Marketplace.from_parquet(spark, data_dir))


def seller_active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first sale date, last sale date and tenure in months per seller."""
    return sellers.active_dates(Marketplace.from_parquet(spark, data_dir))


def seller_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, unit count and units per order for each seller."""
    return sellers.quantity(Marketplace.from_parquet(spark, data_dir))


def seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per seller."""
    return sellers.sales(Marketplace.from_parquet(spark, data_dir))


def seller_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, unit count, units per order and sales for each seller."""
    return sellers.volume(Marketplace.from_parquet(spark, data_dir))


def seller_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean score and star rating shares per reviewed seller."""
    return sellers.review_score(Marketplace.from_parquet(spark, data_dir))


def seller_review_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean score, star rating shares and negative review cost per reviewed seller."""
    return sellers.review_cost(Marketplace.from_parquet(spark, data_dir))


def seller_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seller feature table."""
    df = sellers.training(Marketplace.from_parquet(spark, data_dir))
    return publish(df, "seller_training", data_dir, output_dir)


def seller_economics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seller feature table with the platform's revenue, review cost and profit."""
    df = sellers.economics(Marketplace.from_parquet(spark, data_dir))
    return publish(df, "seller_economics", data_dir, output_dir)


def customer_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer feature table: recency, spending, deliveries, reviews and profit."""
    df = customers.training(Marketplace.from_parquet(spark, data_dir))
    return publish(df, "customer_training", data_dir, output_dir)
