"""Distances between sample distributions and a baseline distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from marketspark.functions.values import alias_columns
from marketspark.operators.ordered import scan


def ks_distances(
    df: DataFrame, group_col: str, sample_col: str, value_col: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each sample and its group's baseline.

    Rows with a null ``sample_col`` form the baseline. ``n_values`` and ``n_baseline`` count the
    non-null values in the sample and the baseline. ``ks_distance`` is null if there is no baseline.

    Only the baseline's empirical CDF increases between consecutive sample values, so the maximum
    difference occurs at or just below a sample value. The baseline is therefore sorted only once,
    rather than once per sample.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(group_col, value_col, sample_col)
        .agg(count("*").alias("n"))
    )
    baseline_count = when(isnull(sample_col), col("n"))
    # Each window partition has at most one row per sample.
    n_equal = zeroifnull(
        F.sum(baseline_count).over(Window.partitionBy(group_col, value_col))
    )
    cumulative_counts = scan(
        counts.withColumn("n_equal", n_equal),
        [group_col],
        [value_col, sample_col],
        running={"baseline_up_to": baseline_count},
        totals={"n_baseline": baseline_count},
    )
    samples = cumulative_counts.filter(isnotnull(sample_col))
    samples = scan(
        samples,
        [group_col, sample_col],
        [value_col],
        running={"up_to": "n"},
        totals={"n_values": "n"},
    )
    cdf_differences = (
        F.abs(
            expr(sample_expr) / col("n_values")
            - try_divide(expr(baseline_expr), "n_baseline")
        )
        for sample_expr, baseline_expr in [
            ("up_to", "baseline_up_to"),
            ("up_to - n", "baseline_up_to - n_equal"),
        ]
    )
    return samples.groupBy(group_col, sample_col, "n_values", "n_baseline").agg(
        *alias_columns(ks_distance=F.max(greatest(*cdf_differences)))
    )
