"""Seller history reports: cohort retention, monthly performance and point-in-time reputation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketspark.functions.times import days_interval, month_number, month_start
from marketspark.functions.values import alias_columns, round_money, total
from marketspark.operators.joins import lookup_join, salted_join, union_by_name
from marketspark.operators.ordered import scan, value_positions
from marketspark.plans import orders, turnover
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import ANSWERED_AT, APPROVED_AT, PURCHASED_AT
from marketspark.sources.workspace import materialize, scratch_table

RECENT_DAYS = 90
# Orders with at most this many reviews always have their reviews replicated to each seller.
_REVIEW_SKEW_THRESHOLD = 64
_REPUTATION_SUMS = ("reviews", "stars", "recent_reviews", "recent_stars")


def cohort_retention(market: Marketplace) -> DataFrame:
    """Compute monthly retention and sales for seller cohorts, defined by month of first sale."""
    approved_orders = market.orders("order_id", APPROVED_AT).dropna()
    seller_months = (
        lookup_join(
            turnover.items_for_entity(market, "seller_id", "order_id", "price"),
            approved_orders,
            "order_id",
        )
        .groupBy("seller_id", month_start(APPROVED_AT).alias("month"))
        .agg(total("price").alias("sales"))
    )
    # Window partitions stay small: at most one row per seller and month, then per cohort and month.
    first_month = F.min("month").over(Window.partitionBy("seller_id"))
    activity = (
        seller_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", month_number("month").alias("month"))
        .agg(*alias_columns(sellers=count("*"), sales=F.sum("sales")))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    last_month = F.max("month").over(Window.partitionBy())
    # Fill gaps by generating rows for the inactive months that follow each active month.
    filled_months = activity.withColumns(
        {
            "cohort_size": first("sellers").over(cohort_window),
            "until": coalesce(lead("month").over(cohort_window) - 1, last_month),
        }
    ).withColumn("shown", explode(sequence("month", "until")))
    is_active = col("shown") == col("month")
    active_sellers = when(is_active, col("sellers")).otherwise(0)
    return filled_months.select(
        "cohort_month",
        *alias_columns(
            months_since=col("shown") - month_number("cohort_month"),
            cohort_size="cohort_size",
            active_sellers=active_sellers,
            retention=active_sellers / col("cohort_size"),
            sales=when(is_active, col("sales")).otherwise(0.0),
        ),
    )


def monthly_scorecard(market: Marketplace) -> DataFrame:
    """Compute orders, sales, rank and trailing three-month score per seller and purchase month."""
    purchases = market.orders("order_id", PURCHASED_AT).dropna()
    order_facts = purchases.join(
        orders.aggregate_reviews_by_order(market), "order_id", "left"
    )
    sum_exprs = [total(name).alias(name) for name in ("sales", "n_scored", "score_sum")]
    seller_months = (
        lookup_join(turnover.order_lines(market, "seller_id"), order_facts, "order_id")
        .groupBy("seller_id", month_start(PURCHASED_AT).alias("month_start"))
        .agg(count("*").alias("n_orders"), *sum_exprs)
    )
    # Window partitions stay small: at most one row per seller and month.
    seller_window = Window.partitionBy("seller_id").orderBy(month_number("month_start"))
    trailing_3m_window = seller_window.rangeBetween(-2, 0)
    n_reviews = F.sum("n_scored").over(trailing_3m_window)
    derived_columns = {
        "previous_sales": zeroifnull(
            F.sum("sales").over(seller_window.rangeBetween(-1, -1))
        ),
        "n_reviews_3m": n_reviews,
        "review_score_3m": try_divide(
            F.sum("score_sum").over(trailing_3m_window), n_reviews
        ),
        "standing": 0 - round_money("sales"),
    }
    scorecards = materialize(seller_months.withColumns(derived_columns))
    sales_ranks = value_positions(scorecards, ["month_start"], "standing")
    return lookup_join(scorecards, sales_ranks, ["month_start", "standing"]).select(
        "seller_id",
        "month_start",
        "n_orders",
        "sales",
        "previous_sales",
        (col("n_below") + 1).alias("sales_rank"),
        "n_reviews_3m",
        "review_score_3m",
    )


def reputation_at_purchase(market: Marketplace) -> DataFrame:
    """Compute each seller's all-time and 90-day review metrics as of each order's purchase time.

    To avoid joining purchases to reviews, both are unioned into one timeline per seller, and
    running totals are computed in one scan. An order with a skewed review count also gets its own
    timeline. If one of its sellers has fewer orders than that order has reviews, the seller's
    purchases are replicated to the order's timeline, which is cheaper than replicating the reviews.
    """
    order_sellers = scratch_table(orders.distinct_order_entities(market, "seller_id"))
    purchase_times = (
        market.orders("order_id", PURCHASED_AT).dropna().toDF("order_id", "time")
    )
    purchases = lookup_join(order_sellers, purchase_times, "order_id")
    reviews = market.reviews("order_id", "review_score", ANSWERED_AT).dropna()
    skewed_pairs = scratch_table(_find_skewed_order_sellers(order_sellers, reviews))

    replicated_reviews = lookup_join(
        lookup_join(order_sellers, skewed_pairs, skewed_pairs.columns, "left_anti"),
        reviews,
        "order_id",
    )
    skewed_order_reviews = lookup_join(
        reviews, skewed_pairs.select("order_id").distinct(), "order_id"
    )
    purchases_to_replicate = lookup_join(
        purchases, skewed_pairs.select("seller_id").distinct(), "seller_id"
    )
    replicated_purchases = salted_join(
        purchases_to_replicate,
        skewed_pairs.withColumnRenamed("order_id", "host"),
        ["seller_id"],
    )
    sum_exprs = [F.sum(name).alias(name) for name in _REPUTATION_SUMS]
    purchase_dfs = [
        _with_timeline_key(purchases, "seller", "seller_id"),
        _with_timeline_key(replicated_purchases, "order", "host"),
    ]
    review_dfs = [
        _with_timeline_key(replicated_reviews, "seller", "seller_id"),
        _with_timeline_key(skewed_order_reviews, "order", "order_id"),
    ]
    partial_totals = _with_prior_review_totals(
        union_by_name(purchase_dfs), union_by_name(review_dfs)
    )
    review_totals = partial_totals.groupBy("order_id", "seller_id").agg(*sum_exprs)
    return review_totals.select(
        "order_id",
        "seller_id",
        col("reviews").alias("n_reviews"),
        try_divide("stars", "reviews").alias("review_score"),
        col("recent_reviews").alias("n_reviews_90d"),
        try_divide("recent_stars", "recent_reviews").alias("review_score_90d"),
    )


def _find_skewed_order_sellers(
    order_sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return order-seller pairs where a skewed order has more reviews than its seller has orders."""
    review_counts = reviews.groupBy("order_id").agg(count("*").alias("n_reviews"))
    order_counts = order_sellers.groupBy("seller_id").agg(count("*").alias("n_orders"))
    candidate_pairs = lookup_join(
        order_sellers,
        review_counts.filter(col("n_reviews") > _REVIEW_SKEW_THRESHOLD),
        "order_id",
    )
    pairs_with_counts = lookup_join(candidate_pairs, order_counts, "seller_id")
    return pairs_with_counts.filter(col("n_orders") < col("n_reviews")).select(
        "order_id", "seller_id"
    )


def _with_timeline_key(df: DataFrame, entity_type: str, id_column: str) -> DataFrame:
    return df.withColumn("timeline", concat_ws(" ", lit(entity_type), id_column)).drop(
        "host"
    )


def _with_prior_review_totals(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the count and score sum of earlier reviews on the same ``timeline`` to each purchase."""
    arrival_event = _review_event(col(ANSWERED_AT), overall=1, recent=1)
    expiry_event = _review_event(
        col(ANSWERED_AT) + days_interval(RECENT_DAYS), overall=0, recent=-1
    )
    review_deltas = (
        reviews.groupBy("timeline", ANSWERED_AT)
        .agg(*alias_columns(reviews=count("*"), stars=F.sum("review_score")))
        .select("timeline", inline(array(arrival_event, expiry_event)))
    )
    # Purchases sort first on timestamp ties, so they exclude new reviews but include expiring ones.
    events = scan(
        union_by_name([purchases.withColumn("is_review", lit(False)), review_deltas]),
        group=["timeline"],
        order=["time", "is_review", "order_id"],
        running={name: name for name in _REPUTATION_SUMS},
    )
    return events.filter(~col("is_review"))


def _review_event(event_time: Column, overall: int, recent: int) -> Column:
    """Build a struct of deltas to the overall and recent totals, each with the given sign."""
    review_count = col("reviews")
    score_sum = col("stars")
    return struct(
        event_time.alias("time"),
        lit(True).alias("is_review"),
        (review_count * overall).alias("reviews"),
        (score_sum * overall).alias("stars"),
        (review_count * recent).alias("recent_reviews"),
        (score_sum * recent).alias("recent_stars"),
    )
