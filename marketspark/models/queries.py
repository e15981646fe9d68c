"""Query entry points that run the models on a directory of Parquet input tables.

Predictive queries train on data before a cutoff, save the model to ``output_dir`` (the shared
directory by default), and return predictions for data from the cutoff onwards.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketspark.models import (
    churn,
    delivery_forecast,
    drift,
    score_factors,
    segments,
    sentiment,
)
from marketspark.models import one_star_risk as risk
from marketspark.models.training import TRAINING_CUTOFF, ModelStore, is_before
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import ANSWERED_AT, DELIVERED_AT, PURCHASED_AT
from marketspark.sources.workspace import materialize, result_folder


def significant_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order features with a significant effect on the review score."""
    return score_factors.score_regression(Marketplace.from_parquet(spark, data_dir))


def significant_coefficients_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order features with a significant effect on the odds of one or five stars."""
    return score_factors.star_odds_regression(Marketplace.from_parquet(spark, data_dir))


def significant_coefficients_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant review score predictors, with standard errors clustered by order."""
    market = Marketplace.from_parquet(spark, data_dir)
    return score_factors.score_regression(market, cluster="order_id")


def one_star_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant one-star predictors, controlling for seller and customer location."""
    return score_factors.one_star_fixed_effects(
        Marketplace.from_parquet(spark, data_dir)
    )


def order_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Measure the monthly drift of each order feature since the training cutoff."""
    return drift.order_feature_drift(Marketplace.from_parquet(spark, data_dir), cutoff)


def category_score_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return significant category effects on review score, controlling for wait time and price."""
    return score_factors.category_regression(Marketplace.from_parquet(spark, data_dir))


def seller_wait_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's change in review score per additional day of wait time."""
    return score_factors.seller_wait_slopes(Marketplace.from_parquet(spark, data_dir))


def seller_product_score_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose review scores into seller and product effects."""
    return score_factors.seller_and_product_effects(
        Marketplace.from_parquet(spark, data_dir)
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by speed, rating, tenure and size."""
    return segments.cluster_sellers(Marketplace.from_parquet(spark, data_dir))


def delivery_hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place ten delivery hubs close to demand and assign each zip prefix to a hub."""
    return segments.place_delivery_hubs(Marketplace.from_parquet(spark, data_dir))


def seller_churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the seller churn model, then score the sellers active at the cutoff."""
    market = Marketplace.from_parquet(spark, data_dir)
    cutoff_date = datetime.fromisoformat(cutoff)
    examples = materialize(
        churn.build_examples(
            market, [cutoff_date, *churn.get_training_dates(cutoff_date)]
        )
    )
    before_cutoff = is_before("as_of", cutoff)
    model = churn.train(examples.filter(before_cutoff))
    model_dir = result_folder(spark, "seller_churn_risk", data_dir, output_dir)
    ModelStore(spark, model_dir).save(model)
    return churn.predict(model, examples.filter(~before_cutoff)).select(
        "seller_id", "churned", "probability"
    )


def one_star_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the one-star review model, then score the orders placed since the cutoff."""
    examples = materialize(risk.examples(Marketplace.from_parquet(spark, data_dir)))
    before_cutoff = is_before(PURCHASED_AT, cutoff)
    model = risk.train(examples.filter(before_cutoff))
    model_dir = result_folder(spark, "one_star_risk", data_dir, output_dir)
    ModelStore(spark, model_dir).save(model)
    scored = risk.predict(model, examples.filter(~before_cutoff))
    return scored.select("order_id", "is_one_star", "probability")


def delivery_time_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the delivery time model, then score the orders placed since the cutoff."""
    examples = materialize(
        delivery_forecast.examples(Marketplace.from_parquet(spark, data_dir))
    )
    before_cutoff = is_before(PURCHASED_AT, cutoff)
    model = delivery_forecast.train(
        examples.filter(before_cutoff & is_before(DELIVERED_AT, cutoff))
    )
    model_dir = result_folder(spark, "delivery_time_forecast", data_dir, output_dir)
    ModelStore(spark, model_dir).save(model)
    forecasts = delivery_forecast.predict(
        model, examples.filter(~before_cutoff).dropna(subset=[PURCHASED_AT])
    )
    return forecasts.select("order_id", "wait_time", "predicted_wait_time")


def review_comment_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the sentiment model, then score all comments outside the training set."""
    examples = sentiment.examples(Marketplace.from_parquet(spark, data_dir))
    is_train = is_before(ANSWERED_AT, cutoff) & col("is_negative").isNotNull()
    model = sentiment.train(examples.filter(is_train))
    model_dir = result_folder(spark, "review_comment_sentiment", data_dir, output_dir)
    ModelStore(spark, model_dir).save(model)
    scored = sentiment.predict(model, examples.filter(~is_train))
    return scored.select("review_id", "order_id", "is_negative", "probability")
