"""Helpers for null handling and column aliasing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    log1p,
    signum,
    try_divide,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**expressions: ColumnOrName) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` and ``agg``."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(value))


def ratio_of_sums(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a mean or share from pre-aggregated rows; null if empty or the denominator is 0."""
    return try_divide(F.sum(numerator), F.sum(denominator))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the mean of ``value`` weighted by ``weight``, ignoring null values."""
    value = as_column(value)
    weight = as_column(weight)
    return ratio_of_sums(value * weight, when(value.isNotNull(), weight))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < float("inf")


def round_money(amount: ColumnOrName) -> Column:
    """Round to four decimals so that floating-point error does not affect comparisons or ranks."""
    return F.round(amount, 4)


def fast_round(value: ColumnOrName, decimals: int) -> Column:
    """Round using double arithmetic, which is much cheaper than ``round`` on large datasets."""
    value, scale = as_column(value), 10.0**decimals
    scaled = F.abs(value) * scale
    return when(
        scaled < 2.0**52, floor(scaled + 0.5) * signum(value) / scale
    ).otherwise(value)


def log_scale(amount: ColumnOrName) -> Column:
    """Return ``log(1 + amount)`` as a model feature; 0 unless the amount is positive and finite."""
    amount = as_column(amount)
    return when((amount > 0) & is_finite(amount), log1p(amount)).otherwise(0.0)
