"""Reports on platform profit and loss, and the impact of removing sellers or products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from marketspark.functions.times import (
    DAYS_PER_BILLING_MONTH,
    billing_months_between,
    month_start,
)
from marketspark.functions.values import alias_columns, round_money, total
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.operators.ordered import scan
from marketspark.plans import orders, products, sellers, turnover
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import APPROVED_AT
from marketspark.sources.workspace import materialize
from marketspark.tariff import STANDARD_TARIFF, Tariff


def seller_removal_curve(
    market: Marketplace, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute the remaining platform profit as each seller is removed, least profitable first.

    ``is_best_cut`` marks the last loss-making seller; further removals cannot increase profit.
    """
    profits = round_money("profits").alias("profits")
    seller_economics = sellers.economics_per_seller(market, tariff).select(
        "seller_id", profits, "quantity", "revenues", "cost_of_reviews"
    )
    # In descending profit order, the preceding rows are the sellers that remain.
    curve = scan(
        seller_economics,
        group=[],
        order=["profits", "seller_id"],
        descending=True,
        running={
            "sellers_seen": lit(1),
            "quantity_seen": "quantity",
            "revenues_seen": "revenues",
            "cost_seen": "cost_of_reviews",
        },
        totals={"n_sellers": lit(1)},
        previous={"next_profits": "profits"},
    )
    revenues = col("revenues_seen") - col("revenues")
    cost = col("cost_seen") - col("cost_of_reviews")
    return curve.select(
        "seller_id",
        *alias_columns(
            n_removed=col("n_sellers") - col("sellers_seen") + 1,
            profits="profits",
            remaining_quantity=col("quantity_seen") - col("quantity"),
            remaining_revenues=revenues,
            remaining_cost=cost,
            remaining_profits=revenues - cost,
            is_best_cut=(col("profits") < 0) & (zeroifnull("next_profits") >= 0),
        ),
    )


def product_removal_impact(
    market: Marketplace, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compare each seller's sales, review cost and profit with and without loss-making products."""
    unprofitable_products = products.economics(market, tariff).filter(
        round_money("profits") < 0
    )
    items = market.items(
        "order_id", "product_id", "seller_id", "shipping_limit_date", "price"
    )
    remaining_items = lookup_join(
        items, unprofitable_products.select("product_id"), "product_id", "left_anti"
    )

    def compute_seller_metrics(scenario: Marketplace, suffix: str) -> DataFrame:
        seller_economics = sellers.economics_per_seller(scenario, tariff)
        metrics = seller_economics.select(
            "seller_id", "sales", "cost_of_reviews", "profits"
        )
        return metrics.toDF(
            "seller_id", f"sales_{suffix}", f"cost_{suffix}", f"profits_{suffix}"
        )

    before = compute_seller_metrics(market, "before")
    after = compute_seller_metrics(
        market.replacing(order_items=remaining_items), "after"
    )
    return before.join(after, "seller_id", "left").select(
        "seller_id",
        col("sales_after").isNotNull().alias("stays"),
        *before.columns[1:],
        *[zeroifnull(column).alias(column) for column in after.columns[1:]],
    )


def monthly_profit(market: Marketplace, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute profit per calendar month from commissions, subscription fees and review costs.

    Sales and review costs are recognized at order approval. A seller's fee is due on its first
    sale and every 30 days after that, once per billed month.
    """
    approved_orders = market.orders("order_id", APPROVED_AT).dropna()
    order_facts = approved_orders.join(
        orders.aggregate_reviews_by_order(market, tariff), "order_id", "left"
    )
    seller_months = materialize(
        lookup_join(turnover.order_lines(market, "seller_id"), order_facts, "order_id")
        .groupBy("seller_id", month_start(APPROVED_AT).alias("month_start"))
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("review_cost").alias("cost_of_reviews"),
            F.min(APPROVED_AT).alias("first_sale"),
            F.max(APPROVED_AT).alias("last_sale"),
        )
    )
    ledger_entries = union_by_name(
        [seller_months, _subscription_payments(seller_months, tariff)]
    )
    sum_exprs = [
        total(name).alias(name)
        for name in ("sales", "subscription_fees", "cost_of_reviews")
    ]
    revenues = tariff.commission(col("sales")) + col("subscription_fees")
    # The unpartitioned window is safe: its input has only one row per calendar month.
    return (
        ledger_entries.groupBy("month_start")
        .agg(*sum_exprs)
        .withColumns(
            {"revenues": revenues, "profits": revenues - col("cost_of_reviews")}
        )
        .withColumn(
            "cumulative_profits", F.sum("profits").over(Window.orderBy("month_start"))
        )
    )


def review_cost_allocation(
    market: Marketplace, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each seller's review cost, charged in full and prorated by units within each order.

    Only the prorated costs sum to the platform's total review cost.
    """
    items = market.items("order_id", "seller_id").dropna()
    order_sellers = items.groupBy("order_id", "seller_id").agg(
        count("*").alias("units")
    )
    review_costs = orders.aggregate_reviews_by_order(market, tariff).filter(
        col("review_cost") > 0
    )
    order_size_exprs = alias_columns(order_units=F.sum("units"), n_sellers=count("*"))
    orders_with_cost = (
        order_sellers.groupBy("order_id")
        .agg(*order_size_exprs)
        .join(review_costs, "order_id")
    )
    unit_share = col("units") / col("order_units")
    return (
        lookup_join(order_sellers, orders_with_cost, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            total("review_cost").alias("charged_cost"),
            total(col("review_cost") * unit_share).alias("allocated_cost"),
            count_if(col("n_sellers") > 1).alias("n_shared_orders"),
        )
    )


def top_products(
    market: Marketplace, top_n: int = 10, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the ``top_n`` most and least profitable products in each category."""
    output_columns = ["product_id", "profits", "sales", "quantity", "review_score"]
    candidates = (
        products.economics(market, tariff)
        .filter(col("category").isNotNull())
        .withColumn("profits", round_money("profits"))
        .select(
            "category", explode(lit(["best", "worst"])).alias("side"), *output_columns
        )
    )
    sort_key = when(col("side") == "best", -col("profits")).otherwise(col("profits"))
    rank_window = Window.partitionBy("category", "side").orderBy(sort_key, "product_id")
    # Spark pushes the row_number limit below the shuffle, so each task sends only its local top N.
    ranked = candidates.withColumn("profit_rank", row_number().over(rank_window))
    top_ranked = ranked.filter(col("profit_rank") <= top_n)
    return top_ranked.select("category", "side", "profit_rank", *output_columns)


def _subscription_payments(seller_months: DataFrame, tariff: Tariff) -> DataFrame:
    first_sale = F.min("first_sale")
    last_sale = F.max("last_sale")
    billed_months = tariff.billed_months(
        billing_months_between(first_sale, last_sale)
    ).cast("int")
    subscriptions = seller_months.groupBy("seller_id").agg(
        *alias_columns(since=first_sale.cast("date"), billed=billed_months)
    )
    payment = posexplode(array_repeat(lit(float(tariff.monthly_fee)), "billed"))
    due_date = date_add("since", col("payment_no") * DAYS_PER_BILLING_MONTH)
    payments = subscriptions.select(
        "since", payment.alias("payment_no", "subscription_fees")
    )
    return payments.select(
        month_start(due_date).alias("month_start"), "subscription_fees"
    )
