"""Assortment reports: sales breakdowns, seller concentration and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from marketspark.functions.times import month_start
from marketspark.functions.values import alias_columns, total
from marketspark.operators.components import connected_components
from marketspark.operators.cooccurrence import (
    find_connecting_pairs,
    find_cooccurring_pairs,
)
from marketspark.operators.density import kernel_density
from marketspark.operators.frequent import heavy_hitters
from marketspark.operators.joins import lookup_join
from marketspark.operators.ordered import scan
from marketspark.plans import orders, places, products, turnover
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import PURCHASED_AT
from marketspark.sources.workspace import ScratchTables, materialize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def sales_cube(market: Marketplace) -> DataFrame:
    """Build a cube of orders, units, sales and freight by month, category and customer state.

    ``grouped_by`` lists each row's grouping dimensions, distinguishing subtotals from null values.
    An order has one month and one state, so order counts are additive across those dimensions. Only
    category needs a per-order rollup, and the cube itself runs on pre-aggregated rows.
    """
    items = market.items("order_id", "product_id", "price", "freight_value")
    order_totals = (
        products.with_category(
            market, items.filter(col("order_id").isNotNull()), "left"
        )
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            (grouping("category") == 0).alias("by_category"),
            count("*").alias("quantity"),
            F.sum("price").alias("sales"),
            F.sum("freight_value").alias("freight_value"),
        )
    )
    orders_df = market.orders("order_id", "customer_id", PURCHASED_AT)
    dimensions = places.with_customer(market, orders_df, "customer_state").select(
        "order_id", month_start(PURCHASED_AT).alias("month_start"), "customer_state"
    )
    sums = [total(name).alias(name) for name in ("quantity", "sales", "freight_value")]
    fixed_keys = ["by_category", "category"]
    cube_keys = ["month_start", "customer_state"]
    cells = lookup_join(order_totals, dimensions, "order_id").groupBy(
        *fixed_keys, *cube_keys
    )
    cells = cells.agg(count("*").alias("n_orders"), *sums)

    grouping_label = concat_ws(
        "+",
        when(grouping("month_start") == 0, "month"),
        when(col("by_category"), "category"),
        when(grouping("customer_state") == 0, "state"),
    )
    grouping_sets = [
        fixed_keys + subset for subset in (cube_keys, cube_keys[:1], cube_keys[1:], [])
    ]
    cube = cells.groupingSets(grouping_sets, *fixed_keys, *cube_keys).agg(
        when(grouping_label == "", "total")
        .otherwise(grouping_label)
        .alias("grouped_by"),
        F.sum("n_orders").alias("n_orders"),
        *sums,
    )
    output_keys = ["grouped_by", "month_start", "category", "customer_state"]
    return cube.select(*output_keys, "n_orders", "quantity", "sales", "freight_value")


def seller_concentration(market: Marketplace) -> DataFrame:
    """Compute seller concentration metrics per category.

    ``concentration`` is the Herfindahl index: the sum of the sellers' squared shares of sales.
    """
    items = turnover.items_for_entity(market, "seller_id", "product_id", "price")
    seller_product_sales = items.groupBy("seller_id", "product_id").agg(
        F.sum("price").alias("sales")
    )
    # Materialize first so a task retry cannot change a sum and move a row to another range partition.
    seller_category_sales = materialize(
        products.with_category(market, seller_product_sales)
        .groupBy("category", "seller_id")
        .agg(F.sum("sales").alias("own"))
        .filter(col("own") > 0)
    )
    ranked = scan(
        seller_category_sales,
        group=["category"],
        order=["own", "seller_id"],
        descending=True,
        running={"covered": "own"},
        totals={"all": "own"},
    )
    share = col("own") / col("all")
    prior_cumulative_share = F.round((col("covered") - col("own")) / col("all"), 9)
    return ranked.groupBy("category").agg(
        *alias_columns(
            n_sellers=count("*"),
            sales=F.sum("own"),
            top_seller_share=F.max(share),
            concentration=F.sum(share * share),
            sellers_for_80_percent=count_if(prior_cumulative_share < 0.8),
        )
    )


def bought_together(market: Marketplace) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their ``lift``."""
    order_products = materialize(orders.distinct_order_entities(market, "product_id"))
    total_orders = order_products.agg(
        count_distinct("order_id").cast("double")
    ).scalar()
    lift = col("n_shared") * total_orders / col("n_baskets_a") / col("n_baskets_b")
    return find_cooccurring_pairs(order_products, "order_id", "product_id").select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("n_shared").alias("n_orders"),
        col("n_baskets_a").alias("n_orders_a"),
        col("n_baskets_b").alias("n_orders_b"),
        lift.alias("lift"),
    )


def purchase_families(market: Marketplace) -> DataFrame:
    """Assign each sold product a family: its connected component in the repeat co-purchase graph."""
    order_products = materialize(orders.distinct_order_entities(market, "product_id"))
    with ScratchTables() as scratch:
        edges = find_connecting_pairs(order_products, "order_id", "product_id", scratch)
        components = connected_components(edges, "item_a", "item_b")
    sold_products = order_products.select("product_id").distinct()
    return sold_products.join(
        components.withColumnRenamed("node", "product_id"), "product_id", "left"
    ).select(
        "product_id",
        coalesce("component", "product_id").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
    )


def popular_products(market: Marketplace, support: float = 0.001) -> DataFrame:
    """Find products whose share of all units is at least ``support``, using a heavy hitters sketch."""
    frequent_products = heavy_hitters(market.items("product_id"), "product_id", support)
    return frequent_products.toDF("product_id", "estimated_units", "total_units")


def customer_reach(market: Marketplace) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts per category."""
    orders_df = market.orders("order_id", "customer_id", PURCHASED_AT).dropna()
    order_category_units = (
        products.with_category(market, market.items("order_id", "product_id"))
        .groupBy("order_id", "category")
        .agg(count("*").alias("units"))
    )
    monthly_sketches = (
        lookup_join(order_category_units, orders_df, "order_id")
        .groupBy("category", month_start(PURCHASED_AT).alias("month_start"))
        .agg(
            *alias_columns(
                quantity=F.sum("units"),
                sketch=hll_sketch_agg("customer_id", _SKETCH_BITS),
            )
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return monthly_sketches.select(
        "category",
        "month_start",
        "quantity",
        hll_sketch_estimate("sketch").alias("n_customers"),
        hll_sketch_estimate(cumulative_sketch).alias("n_customers_to_date"),
    )


def price_density(market: Marketplace) -> DataFrame:
    """Compute a binned KDE of unit prices per category, with error within 1% of the exact peak."""
    price_counts = (
        market.items("product_id", "price").groupBy("product_id", "price").count()
    )
    prices = products.with_category(market, price_counts)
    return kernel_density(
        prices, "price", "category", copies="count", bins_per_bandwidth=64
    )
