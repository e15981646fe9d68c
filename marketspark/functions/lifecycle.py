"""Column expressions for order status and delivery times."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from marketspark.functions.times import days_between
from marketspark.functions.values import alias_columns
from marketspark.sources.schemas import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT


def is_delivered() -> Column:
    """Return whether the status is exactly "delivered"; never null."""
    return col("order_status").eqNullSafe("delivered")


def is_abandoned() -> Column:
    """Return whether the status is "canceled" or "unavailable"; never null."""
    return coalesce(col("order_status").isin("canceled", "unavailable"), lit(False))


def wait_days() -> Column:
    """Return fractional days from purchase to delivery."""
    return days_between(PURCHASED_AT, DELIVERED_AT)


def expected_wait_days() -> Column:
    """Return fractional days from purchase to the estimated delivery date."""
    return days_between(PURCHASED_AT, ESTIMATED_AT)


def days_past_estimate() -> Column:
    """Return fractional days from estimated to actual delivery; negative if delivered early."""
    return days_between(ESTIMATED_AT, DELIVERED_AT)


def wait_columns() -> list[Column]:
    """Return actual wait, expected wait and delay. The delay is 0 if early and null if unknown."""
    actual = wait_days()
    expected = expected_wait_days()
    delay = actual - expected
    return alias_columns(
        wait_time=actual,
        expected_wait_time=expected,
        delay_vs_expected=when(delay < 0, 0.0).otherwise(delay),
    )
