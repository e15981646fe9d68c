"""Order features: wait times, review scores, item totals and distances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from marketspark.functions.lifecycle import is_delivered, wait_columns
from marketspark.functions.scores import has_score, review_aggregates
from marketspark.functions.values import (
    ColumnOrName,
    alias_columns,
    total,
    weighted_mean,
)
from marketspark.plans import places
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT
from marketspark.tariff import STANDARD_TARIFF, Tariff

WAIT_INPUT_COLUMNS = (
    "order_id",
    "order_status",
    PURCHASED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
)
_WAIT_COLUMNS = (
    "order_id",
    "wait_time",
    "expected_wait_time",
    "delay_vs_expected",
    "order_status",
)
_AMOUNT_COLUMNS = ("price", "freight_value")


def wait_time(market: Marketplace, *, delivered_only: bool = True) -> DataFrame:
    """Return each order's actual wait time, expected wait time and delay, in days."""
    return _select_wait_times(market.orders(*WAIT_INPUT_COLUMNS), delivered_only)


def review_score(market: Marketplace) -> DataFrame:
    """Return the order ID, score, and five-star and one-star flags for each review row."""
    return market.reviews("order_id", "review_score").select(
        "order_id",
        has_score(5).alias("dim_is_five_star"),
        has_score(1).alias("dim_is_one_star"),
        "review_score",
    )


def aggregate_reviews_by_order(
    market: Marketplace, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate reviews to one row per reviewed order, so joins to the result never fan out."""
    reviews = market.reviews("order_id", "review_score").filter(
        col("order_id").isNotNull()
    )
    return reviews.groupBy("order_id").agg(*review_aggregates(tariff))


def distinct_order_entities(market: Marketplace, *entity_keys: str) -> DataFrame:
    """Return distinct non-null combinations of "order_id" with "seller_id", "product_id" or both."""
    return market.items("order_id", *entity_keys).dropna().distinct()


def item_count(market: Marketplace) -> DataFrame:
    """Count the units in each order that has items."""
    return (
        _read_order_items(market)
        .groupBy("order_id")
        .agg(count("*").alias("number_of_items"))
    )


def seller_count(market: Marketplace) -> DataFrame:
    """Count the distinct sellers in each order that has items."""
    n_sellers = count_distinct("seller_id").alias("number_of_sellers")
    return _read_order_items(market, "seller_id").groupBy("order_id").agg(n_sellers)


def price_and_freight(market: Marketplace) -> DataFrame:
    """Return the total price and total freight of each order that has items."""
    amounts = alias_columns(price=total("price"), freight_value=total("freight_value"))
    return (
        _read_order_items(market, "price", "freight_value")
        .groupBy("order_id")
        .agg(*amounts)
    )


def item_totals(market: Marketplace) -> DataFrame:
    """Aggregate items by order in a single pass: unit count, seller count, price and freight."""
    return (
        _aggregate_shipments(market, *_AMOUNT_COLUMNS)
        .groupBy("order_id")
        .agg(*_item_aggregates())
    )


def distance(market: Marketplace) -> DataFrame:
    """Return the mean seller-to-customer distance in km for each order that has items.

    The mean is weighted by units times seller listings, and is null if no item can be geolocated.
    """
    legs = places.build_shipment_legs(
        market, _aggregate_shipments(market), market.orders("order_id", "customer_id")
    )
    return legs.groupBy("order_id").agg(_mean_distance_km())


def training(
    market: Marketplace,
    *further: str,
    delivered_only: bool = True,
    with_distance: bool = False,
) -> DataFrame:
    """Build the order feature table: wait times, review score and item totals, with no nulls.

    There is one row per scored review, so an order with two reviews appears twice, and summing
    ``price`` over this table double-counts it. Extra order columns named in ``further`` come last
    and may be null. Without distances, no shuffle is needed if the marketplace is bucketed.
    """

    def build_features(subset: Marketplace) -> DataFrame:
        scores = review_score(subset).filter(col("review_score").isNotNull())
        wait_times = _complete_wait_times(
            subset, delivered_only, *further, *["customer_id"] * with_distance
        )
        feature_dfs = (
            [_with_distance(subset, wait_times)]
            if with_distance
            else [wait_times, item_totals(subset)]
        )
        item_cols = [
            name for name in feature_dfs[-1].columns if name not in wait_times.columns
        ]
        joined_df = subset.join_on_order(scores, *feature_dfs)
        return joined_df.select(
            *_WAIT_COLUMNS, *scores.columns[1:], *item_cols, *further
        )

    return market.per_order(build_features)


def _select_wait_times(
    orders: DataFrame, delivered_only: bool, *further: str
) -> DataFrame:
    if delivered_only:
        orders = orders.filter(is_delivered())
    return orders.select("order_id", *wait_columns(), "order_status", *further)


def _complete_wait_times(
    market: Marketplace, delivered_only: bool, *further: str
) -> DataFrame:
    """Return wait times for orders with no null inputs. Unlike ``dropna``, the filter is pushed down."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in WAIT_INPUT_COLUMNS)
    complete_df = market.orders(*dict.fromkeys([*WAIT_INPUT_COLUMNS, *further])).filter(
        is_complete
    )
    return _select_wait_times(complete_df, delivered_only, *dict.fromkeys(further))


def _with_distance(market: Marketplace, orders: DataFrame) -> DataFrame:
    """Add distance and item totals in a single pass, dropping orders with an unknown distance."""
    first_leg_cols = {
        c: when(col("is_first"), col(c)) for c in ("seller_id", *_AMOUNT_COLUMNS)
    }
    legs = places.build_shipment_legs(
        market, _aggregate_shipments(market, *_AMOUNT_COLUMNS), orders
    ).withColumns(first_leg_cols)
    order_cols = [col("order")[name].alias(name) for name in orders.columns[1:]]
    units = when(col("is_first"), col("units"))
    order_totals = legs.groupBy("order_id", *order_cols).agg(
        *_item_aggregates(units), _mean_distance_km()
    )
    return order_totals.filter(col("distance_seller_customer").isNotNull())


def _aggregate_shipments(market: Marketplace, *amount_cols: str) -> DataFrame:
    """Count units and sum ``amount_cols`` by order and seller, including null seller IDs."""
    agg_exprs = [
        count("*").alias("units"),
        *(F.sum(amount).alias(amount) for amount in amount_cols),
    ]
    return (
        _read_order_items(market, "seller_id", *amount_cols)
        .groupBy("order_id", "seller_id")
        .agg(*agg_exprs)
    )


def _item_aggregates(units: ColumnOrName = "units") -> list[Column]:
    counts = alias_columns(
        number_of_items=F.sum(units), number_of_sellers=count("seller_id")
    )
    return [*counts, *(total(amount).alias(amount) for amount in _AMOUNT_COLUMNS)]


def _mean_distance_km() -> Column:
    return weighted_mean("km", col("units") * col("listings")).alias(
        "distance_seller_customer"
    )


def _read_order_items(market: Marketplace, *columns: str) -> DataFrame:
    return market.items("order_id", *columns).filter(col("order_id").isNotNull())
