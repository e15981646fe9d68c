"""Seller churn prediction using logistic regression on recent sales history.

A sale is dated by its order's approval timestamp. As of a given date, a seller is active if it had
a sale in the previous 90 days, and churns if it has none in the next 90 days.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    explode,
    least,
    lit,
    when,
    zeroifnull,
)

from marketspark.functions.times import clock_time, days_between
from marketspark.functions.values import log_scale, alias_columns
from marketspark.models.training import round_prediction
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.plans import orders
from marketspark.session import create_small_dataframe
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import APPROVED_AT, DELIVERED_AT, ESTIMATED_AT

HORIZON_DAYS = 90
_LOOKBACK_DAYS = (30, 90, 180, 365)
_L2_PENALTY = 1e-3


def get_training_dates(
    cutoff: datetime, n_dates: int = 10, step_days: int = 30
) -> list[datetime]:
    """Return snapshot dates whose churn labels are fully observed by the cutoff."""
    return [cutoff - timedelta(HORIZON_DAYS + i * step_days) for i in range(n_dates)]


def build_examples(market: Marketplace, dates: Sequence[datetime]) -> DataFrame:
    """Build point-in-time features and a ``churned`` label per active seller and ``as_of`` date."""
    order_times = market.orders("order_id", APPROVED_AT, DELIVERED_AT, ESTIMATED_AT)
    sales = lookup_join(
        orders.distinct_order_entities(market, "seller_id"), order_times, "order_id"
    )
    age = col("age")
    delivered_at = col(DELIVERED_AT)
    is_past = age > 0
    was_delivered = is_past & (delivered_at < col("as_of"))
    return (
        sales.withColumn("as_of", explode(array(*map(clock_time, dates))))
        .withColumn("age", days_between(APPROVED_AT, "as_of"))
        .filter(age > -HORIZON_DAYS)
        .groupBy("seller_id", "as_of")
        .agg(
            *[
                count_if(is_past & (age <= n)).alias(f"orders_{n}d")
                for n in _LOOKBACK_DAYS
            ],
            *alias_columns(
                idle_days=F.min(when(is_past, age)),
                tenure_days=F.max(age),
                n_delivered=count_if(was_delivered),
                n_late=count_if(was_delivered & (delivered_at > col(ESTIMATED_AT))),
                churned=bool_and(is_past).cast("int"),
            ),
        )
        .filter(col("idle_days") <= HORIZON_DAYS)
    )


def train(df: DataFrame) -> PipelineModel:
    """Fit the model on the output of ``build_examples``.

    One dummy row per class acts as a prior, so the model predicts 0.5 with no training data.
    """
    features = _build_features()
    prior = create_small_dataframe(df.sparkSession, "churned int", [(0,), (1,)])
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", labelCol="churned", regParam=_L2_PENALTY
        ),
    ]
    return Pipeline(stages=stages).fit(union_by_name([df, prior]).withColumns(features))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the churn ``probability`` to the output of ``build_examples``."""
    scored = model.transform(df.withColumns(_build_features()))
    return scored.select(
        *df.columns, round_prediction("prediction").alias("probability")
    )


def _build_features() -> dict[str, Column]:
    # Expected number of orders since the seller's last sale, at its recent order rate.
    missed_orders = (
        col("idle_days") * col("orders_180d") / (least("tenure_days", lit(180)) + 30)
    )
    return {f"log_orders_{n}d": log_scale(f"orders_{n}d") for n in _LOOKBACK_DAYS} | {
        "idle_share": zeroifnull("idle_days") / HORIZON_DAYS,
        "log_missed_orders": log_scale(missed_orders),
        "log_tenure": log_scale("tenure_days"),
        "late_share": zeroifnull(col("n_late") / (col("n_delivered") + 3)),
    }
