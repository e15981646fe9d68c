"""Data quality checks on the inputs, plus profiling and exclusions for the order feature table."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from marketspark.functions.lifecycle import is_delivered
from marketspark.functions.scores import mean_score
from marketspark.functions.times import month_start
from marketspark.functions.values import alias_columns, total
from marketspark.operators.joins import union_by_name
from marketspark.operators.statistics import correlations, describe, summary_rows
from marketspark.plans import orders
from marketspark.plans.places import CUSTOMER_ZIP, SELLER_ZIP, ZIP
from marketspark.plans.reviews import CATEGORY
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT

ORDER_VARIABLES = (
    "wait_time",
    "expected_wait_time",
    "delay_vs_expected",
    "review_score",
    "number_of_items",
    "number_of_sellers",
    "price",
    "freight_value",
    "distance_seller_customer",
)


def integrity_audit(market: Marketplace) -> DataFrame:
    """Count the checked and failed rows for each data quality rule.

    The rules cover issues that silently drop or duplicate feature table rows: orphaned foreign
    keys, duplicate IDs and invalid values. Each rule name starts with the table it checks.
    """
    return union_by_name([*_key_checks(market), *_value_checks(market)])


def feature_table_exclusions(market: Marketplace) -> DataFrame:
    """Count orders kept or excluded by the order feature table, by month and first failed check."""
    has_null_timestamp = (
        isnull(PURCHASED_AT) | isnull(DELIVERED_AT) | isnull(ESTIMATED_AT)
    )
    outcome = (
        when(~is_delivered(), "not_delivered")
        .when(has_null_timestamp, "missing_time")
        .when(col("number_of_items").isNull(), "no_items")
        .when(col("n_reviews").isNull(), "no_review")
        .when(col("n_scored") == 0, "no_score")
        .otherwise("kept")
    )
    return (
        market.orders(*orders.WAIT_INPUT_COLUMNS)
        .join(orders.item_count(market), "order_id", "left")
        .join(orders.aggregate_reviews_by_order(market), "order_id", "left")
        .groupBy(*alias_columns(month_start=month_start(PURCHASED_AT), outcome=outcome))
        .agg(
            *alias_columns(
                n_orders=count("*"),
                n_reviews=total("n_scored"),
                review_score=mean_score(),
            )
        )
    )


def order_profile(market: Marketplace) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each order feature."""
    return describe(orders.training(market, with_distance=True), ORDER_VARIABLES)


def order_correlations(market: Marketplace) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between the order features."""
    return correlations(orders.training(market, with_distance=True), ORDER_VARIABLES)


def _key_checks(market: Marketplace) -> Iterator[DataFrame]:
    counts = _count_rows_by_key(
        order=market.orders("order_id"),
        item=market.items("order_id"),
        review=market.reviews("order_id"),
    )
    table_pairs = [
        ("item", "order"),
        ("review", "order"),
        ("order", "item"),
        ("order", "review"),
    ]
    yield summary_rows(
        counts,
        [_unmatched_key_rule(table, ref_table) for table, ref_table in table_pairs],
    )

    counts = _count_rows_by_key(
        item=market.items("product_id"), product=market.products("product_id")
    )
    yield summary_rows(counts, [_unmatched_key_rule("item", "product")])

    counts = _count_rows_by_key(
        item=market.items("seller_id"), seller=market.sellers("seller_id")
    )
    yield summary_rows(
        counts, [_unmatched_key_rule("item", "seller"), _duplicate_key_rule("seller")]
    )

    counts = _count_rows_by_key(
        order=market.orders("customer_id"), customer=market.customers("customer_id")
    )
    yield summary_rows(counts, [_unmatched_key_rule("order", "customer")])

    counts = _count_rows_by_key(
        product=market.products(CATEGORY), translation=market.translations(CATEGORY)
    )
    yield summary_rows(counts, [_unmatched_key_rule("product", "translation")])

    counts = _count_rows_by_key(
        customer=market.customers(CUSTOMER_ZIP),
        seller=market.sellers(SELLER_ZIP),
        geolocation=market.geolocation(ZIP),
    )
    yield summary_rows(
        counts,
        [_unmatched_key_rule(name, "geolocation") for name in ("customer", "seller")],
    )

    yield summary_rows(
        _count_rows_by_key(review=market.reviews("review_id")),
        [_duplicate_key_rule("review")],
    )


def _value_checks(market: Marketplace) -> Iterator[DataFrame]:
    delivered_at = col(DELIVERED_AT)
    rules = [
        _build_rule(
            "order_delivered_without_date", is_delivered() & delivered_at.isNull()
        ),
        _build_rule(
            "order_delivered_before_purchase", delivered_at < col(PURCHASED_AT)
        ),
    ]
    yield summary_rows(market.orders("order_status", PURCHASED_AT, DELIVERED_AT), rules)

    score_range_rule = _build_rule(
        "review_score_out_of_range", ~col("review_score").between(1, 5)
    )
    yield summary_rows(market.reviews("review_score"), [score_range_rule])


def _count_rows_by_key(**tables: DataFrame) -> DataFrame:
    """Count each table's rows per key in one aggregation, avoiding a join per rule."""
    keys = union_by_name(
        df.toDF("key").withColumn("table", lit(name)) for name, df in tables.items()
    )
    count_exprs = [count_if(col("table") == name).alias(name) for name in tables]
    return keys.groupBy("key").agg(*count_exprs)


def _build_rule(
    name: str, failure_condition: Column, count_column: str | None = None
) -> Column:
    row_count = col(count_column) if count_column else lit(1)
    count_exprs = alias_columns(
        n_checked=total(row_count), n_failed=total(when(failure_condition, row_count))
    )
    return struct(lit(name).alias("rule_name"), *count_exprs)


def _unmatched_key_rule(table: str, ref_table: str) -> Column:
    return _build_rule(
        f"{table}_without_{ref_table}",
        col("key").isNull() | (col(ref_table) == 0),
        table,
    )


def _duplicate_key_rule(table: str) -> Column:
    return _build_rule(f"{table}_id_repeated", col(table) > 1, table)
