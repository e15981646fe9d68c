"""Effects of order features, categories, sellers and products on review scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketspark.functions.values import alias_columns
from marketspark.operators.effects import fit_additive_effects
from marketspark.operators.fixed_effects import significant_terms_with_fixed_effects
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.operators.regression import (
    fit_lines_by_group,
    significant_coefficients,
    significant_terms_with_factor,
)
from marketspark.plans import orders, places, products
from marketspark.session import run_concurrently
from marketspark.sources.catalog import Marketplace
from marketspark.sources.workspace import materialize

WAIT_AND_BASKET_FEATURES = (
    "wait_time",
    "delay_vs_expected",
    "number_of_items",
    "number_of_sellers",
    "price",
    "freight_value",
)
ORDER_FEATURES = (*WAIT_AND_BASKET_FEATURES, "distance_seller_customer")


def score_regression(
    market: Marketplace,
    features: Sequence[str] = ORDER_FEATURES,
    alpha: float = 0.05,
    cluster: str | None = None,
) -> DataFrame:
    """Return the significant effects of order features on the review score, in stars per unit.

    Set ``cluster`` to "order_id" to account for correlation between reviews of the same order.
    """
    df = orders.training(market, with_distance=True)
    return significant_coefficients(
        df, "review_score", features, cluster=cluster, alpha=alpha
    )


def one_star_fixed_effects(
    market: Marketplace,
    features: Sequence[str] = WAIT_AND_BASKET_FEATURES,
    alpha: float = 0.05,
) -> DataFrame:
    """Return significant one-star log-odds coefficients, with seller and location fixed effects.

    Each review is paired with every seller in its order, and standard errors are clustered by
    order. Identical reviews are aggregated into counts before the seller join to limit fan-out.
    """
    label = "dim_is_one_star"
    factors = ["seller_id", places.CUSTOMER_ZIP]
    reviews = orders.training(market, "customer_id")
    review_counts = reviews.groupBy("order_id", "customer_id", label, *features).count()
    counts_with_zip = places.with_customer(market, review_counts, places.CUSTOMER_ZIP)
    pairs = lookup_join(
        orders.distinct_order_entities(market, "seller_id"), counts_with_zip, "order_id"
    )
    options = {"alpha": alpha, "cluster": "order_id", "copies": "count"}
    terms = significant_terms_with_fixed_effects(
        pairs, label, features, factors, **options
    )
    return terms.withColumnRenamed("n_rows", "n_pairs")


def star_odds_regression(
    market: Marketplace, features: Sequence[str] = ORDER_FEATURES, alpha: float = 0.05
) -> DataFrame:
    """Return the significant effects of order features on the log odds of one and five stars."""
    targets = ["dim_is_one_star", "dim_is_five_star"]
    df = materialize(
        orders.training(market, with_distance=True).select(*targets, *features)
    )

    def fit_target(target: str) -> DataFrame:
        coefficients = significant_coefficients(
            df, target, features, family="binomial", alpha=alpha
        )
        return coefficients.select(lit(target).alias("target"), "*")

    return union_by_name(run_concurrently(df.sparkSession, fit_target, targets))


def category_regression(market: Marketplace, alpha: float = 0.05) -> DataFrame:
    """Return significant category effects on product scores, controlling for wait time and price.

    The reference category is the one whose name sorts first.
    """
    df = products.training(market)
    return significant_terms_with_factor(
        df, "review_score", ["wait_time", "price"], "category", alpha
    )


def seller_wait_slopes(market: Marketplace, min_reviews: int = 10) -> DataFrame:
    """Fit a linear regression of review score on wait time in days for each seller.

    Uses the same orders and reviews as the order feature table.
    """
    score_counts = (
        market.reviews("order_id", "review_score")
        .dropna()
        .groupBy("order_id", "review_score")
        .agg(count("*").alias("copies"))
    )
    observations = score_counts.join(orders.wait_time(market).dropna(), "order_id")
    by_seller = lookup_join(
        orders.distinct_order_entities(market, "seller_id"), observations, "order_id"
    )
    seller_fits = fit_lines_by_group(
        by_seller, "seller_id", "wait_time", "review_score", "copies"
    )
    return seller_fits.filter(col("n") >= min_reviews).withColumnRenamed(
        "n", "n_reviews"
    )


def seller_and_product_effects(
    market: Marketplace, penalty: float = 10.0, tolerance: float = 0.008
) -> DataFrame:
    """Estimate the additive effect of each seller and product on the review score, in stars.

    ``penalty`` shrinks each effect towards 0, equivalent to adding that many average reviews.
    """
    scored = orders.aggregate_reviews_by_order(market).filter(col("n_scored") > 0)
    pair_totals = (
        lookup_join(
            orders.distinct_order_entities(market, "seller_id", "product_id"),
            scored,
            "order_id",
        )
        .groupBy("seller_id", "product_id")
        .agg(*alias_columns(n=F.sum("n_scored"), outcome_sum=F.sum("score_sum")))
    )
    effects = fit_additive_effects(
        pair_totals, "seller_id", "product_id", penalty=penalty, tolerance=tolerance
    )
    columns = ["entity_type", "entity_id", "n_observations", "review_score", "effect"]
    entity_types = ["seller", "product"]
    return union_by_name(
        df.select(lit(entity), "*").toDF(*columns)
        for entity, df in zip(entity_types, effects)
    )
