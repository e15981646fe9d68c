"""Delivery time forecasts in days, using linear regression on features known at purchase time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, month, sqrt, when

from marketspark.functions.lifecycle import expected_wait_days, is_delivered, wait_days
from marketspark.functions.times import days_between
from marketspark.functions.values import log_scale, alias_columns
from marketspark.models.training import round_prediction
from marketspark.plans import orders
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import DELIVERED_AT, PURCHASED_AT

FEATURES = (
    "promised_days",
    "handling_days",
    "distance",
    "root_distance",
    "log_units",
    "is_peak",
)

# Delivery estimates and shipping deadlines beyond these limits are nulled as data entry errors.
_MAX_PROMISED_DAYS = 180
_MAX_HANDLING_DAYS = 30
_PEAK_MONTH = 11
# Light regularization so the fit succeeds with constant features or few examples.
_L2_PENALTY = 1e-2


def examples(market: Marketplace) -> DataFrame:
    """Build ``FEATURES`` for every order, with a ``wait_time`` label for delivered orders."""
    baskets = (
        market.items("order_id", "shipping_limit_date")
        .groupBy("order_id")
        .agg(*alias_columns(units=F.count("*"), deadline=F.max("shipping_limit_date")))
    )
    features = alias_columns(
        promised_days=_null_if_out_of_range(expected_wait_days(), _MAX_PROMISED_DAYS),
        handling_days=_null_if_out_of_range(
            days_between(PURCHASED_AT, "deadline"), _MAX_HANDLING_DAYS
        ),
        distance="distance_seller_customer",
        root_distance=sqrt("distance_seller_customer"),
        log_units=log_scale("units"),
        is_peak=month(PURCHASED_AT).eqNullSafe(_PEAK_MONTH).cast("double"),
    )
    wait_time = when(is_delivered(), wait_days()).alias("wait_time")
    return (
        market.orders(*orders.WAIT_INPUT_COLUMNS)
        .join(baskets, "order_id", "left")
        .join(orders.distance(market), "order_id", "left")
        .select("order_id", PURCHASED_AT, DELIVERED_AT, wait_time, *features)
    )


def train(df: DataFrame) -> PipelineModel:
    """Fit the model on the output of ``examples``, imputing missing feature values with the mean."""
    df = df.filter(col("wait_time").isNotNull())
    non_null_counts = df.agg(*map(F.count, FEATURES)).first()
    input_cols = [name for name, count in zip(FEATURES, non_null_counts) if count]
    if not input_cols:
        raise ValueError("there are no delivered orders to learn from")
    imputed_cols = [f"{name}_filled" for name in input_cols]
    stages = [
        Imputer(inputCols=input_cols, outputCols=imputed_cols),
        VectorAssembler(inputCols=imputed_cols, outputCol="features"),
        GeneralizedLinearRegression(labelCol="wait_time", regParam=_L2_PENALTY),
    ]
    return Pipeline(stages=stages).fit(df)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted_wait_time`` to the output of ``examples``."""
    forecast = round_prediction(greatest("prediction", lit(0.0)))
    return model.transform(df).select(
        *df.columns, forecast.alias("predicted_wait_time")
    )


def _null_if_out_of_range(duration: Column, max_days: int) -> Column:
    return when(duration.between(0, max_days), duration)
