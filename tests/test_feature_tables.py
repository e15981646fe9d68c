"""Test the feature tables against hand-computed results for a small marketplace."""

import pytest
from pyspark.sql import functions as F

from marketspark import Marketplace, Tariff
from marketspark.plans import categories, orders, products, sellers
from marketspark.sources.catalog import MissingInputError
from tests.support import assert_rows, at, create_market, create_table_df

KM_PER_DEGREE = 111.19492664455873


def order(order_id, customer_id, status, *dates):
    return (
        order_id,
        customer_id,
        status,
        *[date and at(f"2018-{date}") for date in dates],
    )


TABLES = {
    "orders": [
        order(
            "o1", "c1", "delivered", "01-01", "01-01", "01-05", "01-11 12:00", "01-09"
        ),
        order("o2", "c2", "delivered", "03-17", "03-17", "03-18", "03-20", "03-27"),
        order("o3", "c3", "delivered", "02-01", "02-01", None, None, "02-11"),
        order("o4", "c1", "canceled", "02-10", None, "02-11", "02-14", "02-20"),
        order("o5", "c3", "delivered", "04-01", "04-01", "04-02", "04-06", "04-11"),
        order("o6", "c2", "delivered", "05-01", "05-01", "05-02", "05-03", "05-11"),
    ],
    "order_items": [
        ("o1", "p1", "s1", at("2018-01-03"), 100.0, 10.0),
        ("o1", "p1", "s1", at("2018-01-03"), 100.0, 10.0),
        ("o1", "p2", "s2", at("2018-01-08"), 50.0, 5.0),
        ("o2", "p1", "s1", at("2018-03-19"), 130.0, 20.0),
        ("o3", "p2", "s3", at("2018-02-03"), 70.0, float("nan")),
        ("o4", "p3", "s2", at("2018-02-12"), 40.0, 4.0),
        ("o5", "p4", "s4", at("2018-04-03"), 20.0, 2.0),
    ],
    "order_reviews": [
        ("r1", "o1", 1, "late"),
        ("r2", "o1", 3, None),
        ("r3", "o2", 5, "ótimo"),
        ("r4", "o3", None, "ok"),
        ("r5", "o4", 2, "no"),
        ("r6", "o6", 4, None),
    ],
    "customers": [("c1", 100), ("c2", 200), ("c3", 999)],
    "sellers": [
        ("s1", 100, "north", "AA"),
        ("s2", 200, "south", "BB"),
        ("s3", 100, "north", "AA"),
        ("s4", 100, "north", "AA"),
        ("s5", 200, "south", "BB"),
    ],
    "geolocation": [(100, -1.0, 0.0), (100, 1.0, 0.0), (200, 0.0, 1.0)],
    "products": [
        ("p1", "cat_a", 10, 100, 1, 500.0, 20.0, 10.0, 15.0),
        ("p2", "cat_a", 20, 200, 3, None, 30.0, 20.0, 25.0),
        ("p3", "cat_b", 30, 300, 2, 900.0, 40.0, 30.0, 35.0),
        ("p4", "cat_x", 40, 400, 4, 100.0, 50.0, 40.0, 45.0),
    ],
    "product_category_name_translation": [("cat_a", "alpha"), ("cat_b", "beta")],
}


@pytest.fixture(scope="module")
def market(spark):
    return create_market(spark, **TABLES)


def test_delay_is_zero_when_early_and_null_when_unknown(market):
    assert_rows(
        orders.wait_time(market),
        [
            ("o1", 10.5, 8, 2.5, "delivered"),
            ("o2", 3, 10, 0, "delivered"),
            ("o3", None, 10, None, "delivered"),
            ("o5", 5, 10, 0, "delivered"),
            ("o6", 2, 10, 0, "delivered"),
        ],
    )


def test_item_totals_count_all_units_and_treat_missing_amounts_as_zero(market):
    assert_rows(
        orders.item_totals(market),
        [
            ("o1", 3, 2, 250, 25),
            ("o2", 1, 1, 130, 20),
            ("o3", 1, 1, 70, 0),
            ("o4", 1, 1, 40, 4),
            ("o5", 1, 1, 20, 2),
        ],
    )


def test_distance_is_averaged_over_units(market):
    expected = [("o1", KM_PER_DEGREE / 3), ("o2", KM_PER_DEGREE), ("o4", KM_PER_DEGREE)]
    assert_rows(orders.distance(market), [*expected, ("o3", None), ("o5", None)])


@pytest.mark.parametrize("copies", [1, 50])
def test_distance_counts_each_unit_once_per_seller_listing(spark, market, copies):
    locations = [("s1", 100), ("s1", 100), ("s1", 200), ("s1", None)]
    listings_df = create_table_df(spark, "sellers", locations * copies)
    distances_df = orders.distance(market.replacing(sellers=listings_df)).dropna()
    assert_rows(
        distances_df, [("o1", KM_PER_DEGREE / 3), ("o2", KM_PER_DEGREE * 2 / 3)]
    )


@pytest.mark.parametrize(
    ("options", "further"),
    [({}, []), ({"with_distance": True}, []), ({"delivered_only": False}, [("o4", 2)])],
)
def test_order_training_has_one_row_per_scored_review(market, options, further):
    df = orders.training(market, **options).select("order_id", "review_score")
    assert_rows(df, [("o1", 1), ("o1", 3), ("o2", 5), *further])


def test_product_economics_requires_translation_delivery_and_review(market):
    df = products.economics(market)
    assert_rows(
        df.select("product_id", *df.columns[9:]),
        [
            ("p1", 6.75, 110, 1 / 3, 1 / 3, 3, 140, 2, 3, 330, 33, -107),
            ("p2", 10.5, 60, 1 / 3, 0, 2, 140, 2, 2, 120, 12, -128),
        ],
    )


def test_seller_economics(market):
    df = sellers.economics(market).drop(
        "seller_city", "date_first_sale", "date_last_sale"
    )
    assert_rows(
        df,
        [
            ("s1", "AA", 1, 8, 2, 1 / 3, 1 / 3, 3, 140, 2, 3, 1.5, 330, 193, 53),
            ("s2", "BB", 0, 10.5, 0, 1 / 3, 0, 2, 190, 2, 2, 1, 90, 89, -101),
            ("s3", "AA", 0, None, 0, None, None, None, 0, 1, 1, 1, 70, 87, 87),
            ("s4", "AA", 0, 5, 0, None, None, None, 0, 1, 1, 1, 20, 82, 82),
        ],
    )


def test_custom_tariff_changes_profits(market):
    tariff = Tariff(
        commission_rate=0.5, monthly_fee=10, minimum_months=0, review_costs={3: 7}
    )
    profits_df = sellers.economics(market, tariff).select("seller_id", "profits")
    assert_rows(profits_df, [("s1", 178), ("s2", 38), ("s3", 35), ("s4", 10)])


def test_seller_economics_preserves_schema_without_scored_reviews(spark, market):
    unscored_market = market.replacing(
        order_reviews=create_table_df(spark, "order_reviews", [("r", "o1")])
    )
    df = sellers.economics(unscored_market)
    assert df.dtypes == sellers.economics(market).dtypes
    assert_rows(df.select("review_score", "cost_of_reviews"), [(None, 0)] * 4)


@pytest.mark.parametrize(
    ("aggregate", "weight", "price"),
    [
        ("mean", 500, 85),
        ("median", 500, 85),
        ("var", None, 1250),
        ("nunique", 1, 2),
        (lambda column: F.max(column) - F.min(column), 0, 50),
    ],
)
def test_category_summary_always_sums_quantity(market, aggregate, weight, price):
    summary_df = categories.summary(products.economics(market), aggregate)
    df = summary_df.select("category", "product_weight_g", "price", "quantity")
    assert_rows(df, [("alpha", weight, price, 5)])


def test_unknown_aggregate_raises(market):
    with pytest.raises(ValueError, match="unknown aggregate 'mode'"):
        categories.summaries(products.economics(market), ["sum", "mode"])


def test_missing_column_raises_only_when_required_by_plan(market):
    market_without_freight = market.replacing(
        order_items=market.items().drop("freight_value")
    )
    assert sellers.economics(market_without_freight).count() == 4
    with pytest.raises(
        MissingInputError, match="order_items has no column freight_value"
    ):
        orders.training(market_without_freight)


def test_missing_table_error_includes_table_name(market):
    with pytest.raises(MissingInputError, match="order_reviews"):
        orders.training(Marketplace.from_frames(orders=market.orders()))
