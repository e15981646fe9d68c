"""Seller features: delivery speed, tenure, sales volume, reviews and platform profit.

Items are pre-aggregated into shipments, one row per order and seller, and joined to orders once.
Every metric is then an aggregate over shipments, which Spark partially computes before the shuffle.
The wide tables therefore scan each input once, and high-volume sellers do not cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, try_divide, when

from marketspark.functions.lifecycle import is_delivered, wait_days
from marketspark.functions.scores import review_metrics
from marketspark.functions.times import (
    SECONDS_PER_DAY,
    billing_months_between,
    epoch_seconds,
)
from marketspark.functions.values import alias_columns, ratio_of_sums, weighted_mean
from marketspark.operators.joins import lookup_join
from marketspark.plans import orders, turnover
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from marketspark.tariff import STANDARD_TARIFF, Tariff

LOCATION_COLUMNS = ("seller_id", "seller_city", "seller_state")
ORDER_INPUT_COLUMNS = (
    "order_id",
    "order_status",
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
)
_TIMING_COLUMNS = (
    "delay_to_carrier",
    "wait_time",
    "date_first_sale",
    "date_last_sale",
    "months_on_platform",
)
_VOLUME_COLUMNS = ("n_orders", "quantity", "quantity_per_order", "sales")
_SHARE_COLUMNS = ("share_of_one_stars", "share_of_five_stars")


def features(market: Marketplace) -> DataFrame:
    """Return distinct seller locations. A seller listed in two cities keeps both rows.

    Columns outside the declared schema are retained and included in deduplication.
    """
    return market.table("sellers", *LOCATION_COLUMNS, undeclared=True).distinct()


def delay_and_wait(market: Marketplace) -> DataFrame:
    """Return mean carrier handoff delay and customer wait time over each seller's delivered units.

    The delay is floored at 0 after averaging, so early handoffs offset late ones.
    """
    orders_df = market.orders(
        "order_id", "order_status", PURCHASED_AT, SHIPPED_AT, DELIVERED_AT
    )
    deliveries = orders_df.filter(is_delivered()).select(
        "order_id", *_delivery_columns()
    )
    shipments = _aggregate_shipments(
        market.items("order_id", "seller_id", "shipping_limit_date")
    )
    return (
        lookup_join(shipments, deliveries, "order_id")
        .groupBy("seller_id")
        .agg(*_delivery_time_aggregates())
    )


def active_dates(market: Marketplace) -> DataFrame:
    """Return each seller's first and last order approval and tenure in months, across all statuses."""
    approved_orders = market.orders("order_id", APPROVED_AT).dropna()
    items = market.items("order_id", "seller_id").dropna()
    return (
        lookup_join(items, approved_orders, "order_id")
        .groupBy("seller_id")
        .agg(*tenure_aggregates())
    )


def quantity(market: Marketplace) -> DataFrame:
    """Return each seller's order count, unit count and units per order, across all order statuses."""
    return _with_units_per_order(turnover.quantity(market, "seller_id"))


def sales(market: Marketplace) -> DataFrame:
    """Return total sales per seller, excluding freight, across all order statuses."""
    return turnover.sales(market, "seller_id")


def volume(market: Marketplace) -> DataFrame:
    """Compute ``quantity`` and ``sales`` in a single scan of the items."""
    totals = (
        turnover.order_lines(market, "seller_id")
        .groupBy("seller_id")
        .agg(*turnover.volume_aggregates())
    )
    return _with_units_per_order(totals).select("seller_id", *_VOLUME_COLUMNS)


def review_cost(market: Marketplace, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Return mean score, star rating shares and negative review cost per seller.

    Only sellers with a scored review are included. An order's review cost is attributed in full to
    every seller in that order.
    """
    scored_orders = orders.aggregate_reviews_by_order(market, tariff).filter(
        col("n_scored") > 0
    )
    reviewed = lookup_join(
        orders.distinct_order_entities(market, "seller_id"), scored_orders, "order_id"
    )
    return reviewed.groupBy("seller_id").agg(*review_metrics(count_unscored=False))


def review_score(market: Marketplace) -> DataFrame:
    """Return mean score and star rating shares for each seller with a scored review."""
    return review_cost(market).drop("cost_of_reviews")


def training(market: Marketplace) -> DataFrame:
    """Build the seller feature table, with one row per seller and location.

    Only sellers with a delivered and an approved order are included. Review metrics are null for
    sellers without reviews.
    """
    metric_columns = *_TIMING_COLUMNS, *_VOLUME_COLUMNS, "review_score", *_SHARE_COLUMNS
    return _metrics_per_location(market, STANDARD_TARIFF, *metric_columns)


def economics(market: Marketplace, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Build the seller feature table with the platform's revenue, review cost and profit."""
    return _metrics_per_location(
        market,
        tariff,
        *_TIMING_COLUMNS,
        *_SHARE_COLUMNS,
        "review_score",
        "cost_of_reviews",
        *_VOLUME_COLUMNS,
        "revenues",
        "profits",
    )


def economics_per_seller(
    market: Marketplace, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the ``economics`` metrics without location columns, exactly one row per seller."""
    seller_ids = market.sellers("seller_id").distinct()
    return _compute_seller_metrics(market, tariff).join(seller_ids, "seller_id")


def tenure_aggregates() -> list[Column]:
    """Build aggregates for first sale, last sale and tenure in months from approval timestamps."""
    first_sale = F.min(APPROVED_AT)
    last_sale = F.max(APPROVED_AT)
    return alias_columns(
        date_first_sale=first_sale,
        date_last_sale=last_sale,
        months_on_platform=billing_months_between(first_sale, last_sale),
    )


def _metrics_per_location(
    market: Marketplace, tariff: Tariff, *metric_columns: str
) -> DataFrame:
    metrics = _compute_seller_metrics(market, tariff).select(
        "seller_id", *metric_columns
    )
    return lookup_join(features(market), metrics, "seller_id")


def _compute_seller_metrics(market: Marketplace, tariff: Tariff) -> DataFrame:
    """Compute all metrics for sellers with a delivered and an approved order."""

    def with_order_facts(market_subset: Marketplace) -> DataFrame:
        order_times = market_subset.orders(*ORDER_INPUT_COLUMNS).select(
            "order_id", APPROVED_AT, *_delivery_columns()
        )
        items = market_subset.items(
            "order_id", "seller_id", "shipping_limit_date", "price"
        )
        shipments = _aggregate_shipments(items, F.sum("price").alias("sales"))
        # Left joins keep reviews of unknown orders as well as orders without a review.
        order_reviews = orders.aggregate_reviews_by_order(market_subset, tariff)
        return market_subset.join_on_order(
            shipments, order_times, order_reviews, how="left"
        )

    metrics = (
        market.per_order(with_order_facts)
        .groupBy("seller_id")
        .agg(
            bool_or("delivered").alias("delivered"),
            *_delivery_time_aggregates(),
            *tenure_aggregates(),
            *turnover.volume_aggregates(),
            *review_metrics(count_unscored=False),
        )
        .filter(col("delivered") & col("date_first_sale").isNotNull())
        .drop("delivered")
    )
    revenues = tariff.commission(col("sales")) + tariff.subscription(
        col("months_on_platform")
    )
    return _with_units_per_order(metrics).withColumns(
        {"revenues": revenues, "profits": revenues - col("cost_of_reviews")}
    )


def _aggregate_shipments(items: DataFrame, *extra_aggregates: Column) -> DataFrame:
    return (
        items.filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("units"),
            count("shipping_limit_date").alias("n_deadlines"),
            F.sum(epoch_seconds("shipping_limit_date")).alias("deadline_seconds"),
            *extra_aggregates,
        )
    )


def _delivery_columns() -> list[Column]:
    return alias_columns(
        delivered=is_delivered(),
        shipped_seconds=when(is_delivered(), epoch_seconds(SHIPPED_AT)),
        order_wait=when(is_delivered(), wait_days()),
    )


def _delivery_time_aggregates() -> list[Column]:
    """Build aggregates for the unit-weighted mean delay and wait time of delivered shipments."""
    delay_seconds = col("shipped_seconds") * col("n_deadlines") - col(
        "deadline_seconds"
    )
    mean_delay_seconds = ratio_of_sums(
        delay_seconds, when(delay_seconds.isNotNull(), col("n_deadlines"))
    )
    return alias_columns(
        delay_to_carrier=greatest(mean_delay_seconds / SECONDS_PER_DAY, lit(0.0)),
        wait_time=weighted_mean("order_wait", "units"),
    )


def _with_units_per_order(sellers: DataFrame) -> DataFrame:
    return sellers.withColumn("quantity_per_order", try_divide("quantity", "n_orders"))
