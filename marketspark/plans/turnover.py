"""Order counts, unit counts and sales by entity key, either "seller_id" or "product_id".

All order statuses are included. Items with a null order ID count toward sales but not quantity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from marketspark.functions.values import alias_columns, total
from marketspark.sources.catalog import Marketplace


def quantity(market: Marketplace, entity_key: str) -> DataFrame:
    """Return the distinct order count and unit count per entity."""
    counts = alias_columns(
        n_orders=count_distinct("order_id"), quantity=count("order_id")
    )
    return (
        items_for_entity(market, entity_key, "order_id")
        .groupBy(entity_key)
        .agg(*counts)
    )


def sales(market: Marketplace, entity_key: str) -> DataFrame:
    """Return the sum of item prices per entity."""
    return (
        items_for_entity(market, entity_key, "price")
        .groupBy(entity_key)
        .agg(total("price").alias("sales"))
    )


def order_lines(market: Marketplace, entity_key: str) -> DataFrame:
    """Return unit count, non-null price count and total sales per order and entity."""
    aggregates = alias_columns(
        units=count("*"), priced_units=count("price"), sales=F.sum("price")
    )
    return (
        items_for_entity(market, entity_key, "order_id", "price")
        .groupBy("order_id", entity_key)
        .agg(*aggregates)
    )


def volume_aggregates() -> list[Column]:
    """Build aggregates for order count, unit count and sales over an entity's order lines."""
    return alias_columns(
        n_orders=count("order_id"),
        quantity=total(when(col("order_id").isNotNull(), col("units"))),
        sales=total("sales"),
    )


def items_for_entity(market: Marketplace, entity_key: str, *columns: str) -> DataFrame:
    """Return the item rows where ``entity_key`` is not null."""
    return market.items(entity_key, *columns).filter(col(entity_key).isNotNull())
