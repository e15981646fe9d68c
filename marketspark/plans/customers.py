"""Customer features: recency, spending, delivery experience and platform profit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, when

from marketspark.functions.lifecycle import is_delivered, wait_columns
from marketspark.functions.scores import mean_score
from marketspark.functions.times import days_between
from marketspark.functions.values import alias_columns, round_money, total
from marketspark.operators.joins import lookup_join
from marketspark.operators.ordered import value_positions
from marketspark.plans import orders, turnover
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import PURCHASED_AT
from marketspark.sources.workspace import materialize
from marketspark.tariff import STANDARD_TARIFF, Tariff


def training(market: Marketplace, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Build the customer feature table from orders of any status that have a purchase timestamp.

    ``recency_days`` is relative to the marketplace's latest purchase. ``sales_quintile`` (1 to 5)
    is based on the share of customers who spent less, so tied customers get the same quintile.
    """
    states = market.customers("customer_id", "customer_state")
    customers_df = states.join(_customer_totals(market, tariff), "customer_id")
    customers_df = materialize(customers_df.withColumn("spent", round_money("sales")))
    latest_purchase = market.orders(PURCHASED_AT).agg(F.max(PURCHASED_AT)).scalar()
    return lookup_join(
        customers_df, value_positions(customers_df, [], "spent"), "spent"
    ).select(
        *states.columns,
        "n_orders",
        "date_first_order",
        "date_last_order",
        days_between("date_last_order", latest_purchase).alias("recency_days"),
        "quantity",
        "sales",
        "wait_time",
        "delay_vs_expected",
        "review_score",
        "cost_of_reviews",
        (tariff.commission(col("sales")) - col("cost_of_reviews")).alias("profits"),
        expr("int(1 + 5 * n_below div n_values)").alias("sales_quintile"),
    )


def _customer_totals(market: Marketplace, tariff: Tariff) -> DataFrame:
    """Aggregate by customer, pre-aggregating items and reviews by order to avoid join fan-out."""
    orders_df = market.orders("customer_id", *orders.WAIT_INPUT_COLUMNS).filter(
        isnotnull(PURCHASED_AT)
    )
    items = turnover.items_for_entity(market, "order_id", "price")
    order_totals = items.groupBy("order_id").agg(
        *alias_columns(units=count("*"), sales=F.sum("price"))
    )
    return (
        orders_df.select("*", *wait_columns())
        .join(order_totals, "order_id", "left")
        .join(orders.aggregate_reviews_by_order(market, tariff), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                n_orders=count("*"),
                date_first_order=F.min(PURCHASED_AT),
                date_last_order=F.max(PURCHASED_AT),
                quantity=total("units"),
                sales=total("sales"),
                wait_time=avg(when(is_delivered(), col("wait_time"))),
                delay_vs_expected=avg(when(is_delivered(), col("delay_vs_expected"))),
                review_score=mean_score(),
                cost_of_reviews=total("review_cost"),
            )
        )
    )
