"""Feature drift detection between recent orders and the training data of the saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date, trunc, when

from marketspark.functions.values import fast_round
from marketspark.models.training import TRAINING_CUTOFF, is_before
from marketspark.operators.distributions import ks_distances
from marketspark.plans import orders
from marketspark.sources.catalog import Marketplace
from marketspark.sources.schemas import PURCHASED_AT

MONITORED_FEATURES = (
    "wait_time",
    "expected_wait_time",
    "delay_vs_expected",
    "review_score",
    "number_of_items",
    "number_of_sellers",
    "price",
    "freight_value",
)
# Critical value of the Kolmogorov-Smirnov test at the 5% significance level.
KS_CRITICAL_VALUE = 1.358
# Round to this many decimals to remove floating-point noise caused by summation order.
_DECIMALS = 7


def order_feature_drift(
    market: Marketplace,
    cutoff: str = TRAINING_CUTOFF,
    variables: Sequence[str] = MONITORED_FEATURES,
) -> DataFrame:
    """Compute the KS distance from the baseline per feature and purchase month since ``cutoff``.

    The baseline is the orders placed before the cutoff. ``drifted`` flags statistically significant
    distances. Both the distance and the flag are null if the baseline is empty.
    """
    month = when(
        ~is_before(PURCHASED_AT, cutoff), trunc(to_date(PURCHASED_AT), "month")
    )
    feature_cols = [
        fast_round(col(name).cast("double"), _DECIMALS).alias(name)
        for name in variables
    ]
    wide_df = orders.training(market, PURCHASED_AT).select(
        month.alias("month_start"), *feature_cols
    )
    long_df = wide_df.unpivot("month_start", list(variables), "variable", "value")
    threshold = KS_CRITICAL_VALUE * expr(
        "sqrt(1 / n_values + try_divide(1, n_baseline))"
    )
    return ks_distances(long_df, "variable", "month_start", "value").select(
        "month_start",
        "variable",
        "n_values",
        "n_baseline",
        "ks_distance",
        (col("ks_distance") > threshold).alias("drifted"),
    )
