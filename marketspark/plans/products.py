"""Product features: attributes, price, wait time, reviews, sales volume and platform profit.

Wait times and reviews are counted once per order containing the product, regardless of quantity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, lit

from marketspark.functions.lifecycle import is_delivered, wait_days
from marketspark.functions.scores import review_metrics
from marketspark.functions.values import alias_columns, quoted, ratio_of_sums
from marketspark.operators.joins import lookup_join
from marketspark.plans import orders, turnover
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import DELIVERED_AT, PRODUCTS, PURCHASED_AT
from marketspark.tariff import STANDARD_TARIFF, Tariff

_REVIEW_COLUMNS = (
    "share_of_one_stars",
    "share_of_five_stars",
    "review_score",
    "cost_of_reviews",
)
_METRIC_COLUMNS = (
    "wait_time",
    "price",
    *_REVIEW_COLUMNS,
    "n_orders",
    "quantity",
    "sales",
    "revenues",
    "profits",
)


def features(market: Marketplace) -> DataFrame:
    """Return the attributes and English category of each product with a translated category.

    Columns outside the declared schema are passed through at the end. Any whose name collides with
    a computed column of the product tables is prefixed with ``own_``.
    """
    raw_products = market.table("products", undeclared=True)
    extra_columns = _resolve_name_collisions(raw_products.columns[len(PRODUCTS) :])
    return _with_english_category(
        market, raw_products.toDF(*PRODUCTS.names, *extra_columns)
    ).select(
        "product_id",
        col("product_name_lenght").alias("product_name_length"),
        col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "category",
        *map(quoted, extra_columns),
    )


def with_category(
    market: Marketplace, rows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the English product category onto ``rows``. Use ``how="left"`` to keep unmatched rows."""
    products = _with_english_category(
        market, market.products("product_id", "product_category_name")
    )
    return lookup_join(
        rows, products.select("product_id", "category").dropna(), "product_id", how
    )


def price(market: Marketplace) -> DataFrame:
    """Return the mean unit price per sold product."""
    items = turnover.items_for_entity(market, "product_id", "price")
    return items.groupBy("product_id").agg(avg("price").alias("price"))


def quantity(market: Marketplace) -> DataFrame:
    """Return order and unit counts per sold product, across all order statuses."""
    return turnover.quantity(market, "product_id")


def sales(market: Marketplace) -> DataFrame:
    """Return total sales per sold product, excluding freight, across all order statuses."""
    return turnover.sales(market, "product_id")


def volume(market: Marketplace) -> DataFrame:
    """Compute ``price``, ``quantity`` and ``sales`` in a single scan of the items."""
    return (
        turnover.order_lines(market, "product_id").groupBy("product_id").agg(*_volume())
    )


def wait_time(market: Marketplace) -> DataFrame:
    """Return the mean wait time of delivered orders per product."""
    delivered = lookup_join(
        orders.distinct_order_entities(market, "product_id"),
        _delivered_orders(market),
        "order_id",
    )
    return delivered.groupBy("product_id").agg(avg("wait_time").alias("wait_time"))


def review_cost(market: Marketplace, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Return star rating shares, mean score and negative review cost per reviewed product.

    An order's review cost is attributed in full to every product in that order.
    """
    order_reviews = orders.aggregate_reviews_by_order(market, tariff)
    reviewed = lookup_join(
        orders.distinct_order_entities(market, "product_id"), order_reviews, "order_id"
    )
    metrics = reviewed.groupBy("product_id").agg(*review_metrics(count_unscored=True))
    return metrics.select("product_id", *_REVIEW_COLUMNS)


def review_score(market: Marketplace) -> DataFrame:
    """Return star rating shares and mean score per reviewed product."""
    return review_cost(market).drop("cost_of_reviews")


def training(market: Marketplace) -> DataFrame:
    """Build the product feature table.

    Only products with a translated category, a delivered order and a review are included.
    Null values are preserved.
    """
    return economics(market).drop("cost_of_reviews", "revenues", "profits")


def economics(market: Marketplace, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Build the product feature table with the platform's commission, review cost and profit."""
    revenues = tariff.commission(col("sales"))
    earnings = {"revenues": revenues, "profits": revenues - col("cost_of_reviews")}
    metrics = (
        _compute_product_metrics(market, tariff)
        .withColumns(earnings)
        .select("product_id", *_METRIC_COLUMNS)
    )
    return features(market).join(metrics, "product_id")


def _resolve_name_collisions(own: Sequence[str]) -> list[str]:
    computed_names = {
        "product_name_length",
        "product_description_length",
        "category",
        *_METRIC_COLUMNS,
    }
    used_names = computed_names | {name.lower() for name in own}

    def make_unique(name: str) -> str:
        return make_unique(f"own_{name}") if name.lower() in used_names else name

    return [
        make_unique(name) if name.lower() in computed_names else name for name in own
    ]


def _compute_product_metrics(market: Marketplace, tariff: Tariff) -> DataFrame:
    """Compute all metrics for delivered and reviewed products, scanning each input once."""

    def with_order_facts(market_subset: Marketplace) -> DataFrame:
        # Left joins keep reviews of unknown or undelivered orders and wait times of unreviewed ones.
        order_facts = _delivered_orders(
            market_subset
        ), orders.aggregate_reviews_by_order(market_subset, tariff)
        return market_subset.join_on_order(
            turnover.order_lines(market_subset, "product_id"), *order_facts, how="left"
        )

    return (
        market.per_order(with_order_facts)
        .groupBy("product_id")
        .agg(
            (bool_or("delivered") & (F.sum("n_reviews") > 0)).alias("qualifies"),
            avg("wait_time").alias("wait_time"),
            *_volume(),
            *review_metrics(count_unscored=True),
        )
        .filter("qualifies")
    )


def _with_english_category(market: Marketplace, products: DataFrame) -> DataFrame:
    translations = market.translations().withColumnRenamed(
        "product_category_name_english", "category"
    )
    return lookup_join(products, translations, "product_category_name")


def _delivered_orders(market: Marketplace) -> DataFrame:
    orders_df = market.orders("order_id", "order_status", PURCHASED_AT, DELIVERED_AT)
    delivery_columns = alias_columns(delivered=lit(True), wait_time=wait_days())
    return orders_df.filter(is_delivered()).select("order_id", *delivery_columns)


def _volume() -> list[Column]:
    return [
        ratio_of_sums("sales", "priced_units").alias("price"),
        *turnover.volume_aggregates(),
    ]
