"""Customer satisfaction reports: review score drivers, review comments and repeat purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullifzero,
    when,
)

from marketspark.functions.lifecycle import days_past_estimate, is_delivered
from marketspark.functions.scores import review_metrics, score_summary
from marketspark.functions.text import words
from marketspark.functions.times import days_interval, days_between
from marketspark.functions.values import ratio_of_sums, total, weighted_mean
from marketspark.operators.density import kernel_density
from marketspark.operators.joins import null_safe_join, lookup_join
from marketspark.operators.ordered import quantile, value_positions
from marketspark.plans import orders, reviews
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import PURCHASED_AT
from marketspark.sources.workspace import materialize
from marketspark.tariff import STANDARD_TARIFF, Tariff


def order_density(
    market: Marketplace,
    value_column: str = "wait_time",
    group_column: str = "review_score",
) -> DataFrame:
    """Compute the kernel density of an order feature for each value of ``group_column``."""
    return kernel_density(orders.training(market), value_column, group_column)


def score_by_delay(
    market: Marketplace, max_days_late: int = 30, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate scores and review cost by days late, rounded up and capped at ``max_days_late``.

    Covers the same orders and reviews as the order feature table.
    """
    delivered_orders = (
        market.orders(*orders.WAIT_INPUT_COLUMNS).dropna().filter(is_delivered())
    )
    scored_orders = orders.aggregate_reviews_by_order(market, tariff).filter(
        col("n_scored") > 0
    )
    days_late = least(greatest(ceil(days_past_estimate()), lit(0)), lit(max_days_late))
    return (
        delivered_orders.select("order_id", days_late.cast("int").alias("days_late"))
        .join(scored_orders, "order_id")
        .join(orders.distinct_order_entities(market), "order_id")
        .groupBy("days_late")
        .agg(
            F.sum("n_scored").alias("n_reviews"),
            count("*").alias("n_orders"),
            *review_metrics(count_unscored=False),
            ratio_of_sums("review_cost", "n_scored").alias("cost_per_review"),
        )
        .drop("cost_of_reviews")
    )


def repeat_purchases(market: Marketplace, horizon_days: int = 180) -> DataFrame:
    """Compute the repeat purchase rate within ``horizon_days`` by the first order's lowest score.

    Customers whose horizon extends past the latest recorded purchase are excluded.
    """
    all_orders = market.orders("order_id", "customer_id", PURCHASED_AT)
    latest_purchase_time = all_orders.agg(F.max(PURCHASED_AT)).scalar()
    purchases = all_orders.dropna()
    first_purchases = (
        purchases.groupBy("customer_id")
        .agg(F.min(PURCHASED_AT).alias("started"))
        .filter(col("started") + days_interval(horizon_days) <= latest_purchase_time)
    )
    elapsed_days = days_between("started", PURCHASED_AT)
    customers = (
        lookup_join(purchases, first_purchases, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.min(when(elapsed_days == 0, col("order_id"))).alias("order_id"),
            F.min(
                when((elapsed_days > 0) & (elapsed_days <= horizon_days), elapsed_days)
            ).alias("gap"),
        )
    )
    scores_by_order = market.reviews("order_id", "review_score").groupBy("order_id")
    return (
        customers.join(
            scores_by_order.agg(F.min("review_score").alias("first_score")),
            "order_id",
            "left",
        )
        .groupBy("first_score")
        .agg(
            count("*").alias("n_customers"),
            count("gap").alias("n_returned"),
            (count("gap") / count("*")).alias("return_rate"),
            avg("gap").alias("days_to_return"),
        )
    )


def comment_lengths(market: Marketplace) -> DataFrame:
    """Summarize review comment counts and lengths by main category and score."""
    group_keys = [reviews.CATEGORY, "review_score"]
    length_counts = materialize(
        reviews.training(market)
        .groupBy(*group_keys, nullifzero("length_review").alias("length"))
        .agg(count("*").alias("copies"))
    )
    group_stats = length_counts.groupBy(*group_keys).agg(
        F.sum("copies").alias("n_reviews"),
        total(when(col("length").isNotNull(), col("copies"))).alias("n_comments"),
        weighted_mean("length", "copies").alias("mean_length"),
    )
    positions = value_positions(length_counts, group_keys, "length", copies="copies")
    medians = positions.groupBy(*group_keys).agg(
        quantile("length", 0.5).alias("median_length")
    )
    category_total = F.sum("n_reviews").over(Window.partitionBy(reviews.CATEGORY))
    return null_safe_join(group_stats, medians, group_keys, "left").select(
        *group_keys,
        "n_reviews",
        (col("n_reviews") / category_total).alias("share_of_category"),
        "n_comments",
        "mean_length",
        "median_length",
    )


def words_by_score(market: Marketplace, min_reviews: int = 5) -> DataFrame:
    """Summarize review scores for each word found in at least ``min_reviews`` scored comments."""
    scored_comments = market.reviews("review_score", reviews.COMMENT).dropna()
    word = explode(array_distinct(words(reviews.COMMENT))).alias("word")
    return (
        scored_comments.select(word, "review_score")
        .groupBy("word")
        .agg(count("*").alias("n_reviews"), *score_summary())
        .filter(col("n_reviews") >= min_reviews)
    )
