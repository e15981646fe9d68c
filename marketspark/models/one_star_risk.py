"""Logistic regression that predicts an order's risk of a one-star review at delivery time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketspark.functions.lifecycle import is_delivered, wait_columns
from marketspark.functions.values import log_scale
from marketspark.models.training import round_prediction
from marketspark.plans import orders
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import PURCHASED_AT

# Light regularization so the fit succeeds with constant features or few examples.
_L2_PENALTY = 1e-3


def build_delivery_inputs(market: Marketplace) -> DataFrame:
    """Build the model inputs for delivered orders that have items and no missing timestamps."""
    delivered = (
        market.orders(*orders.WAIT_INPUT_COLUMNS).dropna().filter(is_delivered())
    )
    wait_times = delivered.select("order_id", PURCHASED_AT, *wait_columns())
    return wait_times.join(orders.item_totals(market), "order_id")


def examples(market: Marketplace) -> DataFrame:
    """Return delivered orders with a scored review, labelled ``is_one_star`` if any score is 1."""
    scored = orders.aggregate_reviews_by_order(market).filter(col("n_scored") > 0)
    labels = scored.select(
        "order_id", (col("n_one_star") > 0).cast("int").alias("is_one_star")
    )
    return build_delivery_inputs(market).join(labels, "order_id")


def train(df: DataFrame) -> PipelineModel:
    """Fit the model on the output of ``examples``."""
    if df.isEmpty():
        raise ValueError("there are no reviewed orders to learn from")
    features = _build_features()
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", labelCol="is_one_star", regParam=_L2_PENALTY
        ),
    ]
    return Pipeline(stages=stages).fit(df.withColumns(features))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of a one-star review to the output of ``build_delivery_inputs``."""
    scored = model.transform(df.withColumns(_build_features()))
    return scored.select(
        *df.columns, round_prediction("prediction").alias("probability")
    )


def _build_features() -> dict[str, Column]:
    return {
        "log_wait": log_scale("wait_time"),
        "log_delay": log_scale("delay_vs_expected"),
        "is_late": (col("delay_vs_expected") > 0).cast("double"),
        "has_several_sellers": (col("number_of_sellers") > 1).cast("double"),
        "log_items": log_scale("number_of_items"),
        "log_price": log_scale("price"),
        "log_freight": log_scale("freight_value"),
    }
