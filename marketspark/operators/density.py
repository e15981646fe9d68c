"""Kernel density estimates per group, ready to plot side by side."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from marketspark.functions.values import is_finite, alias_columns, weighted_mean
from marketspark.operators.joins import lookup_join
from marketspark.sources.workspace import materialize, scratch_table

# Both are measured in bandwidths: the grid padding beyond the minimum and maximum values, and the
# kernel truncation radius. At the cutoff, the kernel is below 1e-31 of its peak.
_GRID_MARGIN = 3
_KERNEL_CUTOFF = 12


def kernel_density(
    df: DataFrame,
    value_col: str,
    group_col: str,
    *,
    copies: str | None = None,
    grid_size: int = 200,
    bins_per_bandwidth: int | None = None,
) -> DataFrame:
    """Estimate a Gaussian kernel density of ``value_col`` per group, each normalised separately.

    The result has the columns ``group_col``, ``grid_index``, ``x`` and ``density``. The bandwidth
    follows Scott's rule. Missing values and groups with a single distinct value are skipped.
    ``copies`` optionally names a column of frequency weights.

    The curves are exact unless ``bins_per_bandwidth`` is set. In that case, values are binned and
    replaced by the bin mean, so the cost depends on their spread rather than their count.
    With 64 bins per bandwidth, the error is far below 1% of a curve's peak.
    """
    weight = col(copies) if copies else lit(1)
    values = df.select(group_col, col(value_col).cast("double"), weight)
    valid_values = (
        values.toDF("group", "value", "weight").dropna().filter(is_finite("value"))
    )
    counts = materialize(
        valid_values.groupBy("group", "value").agg(F.sum("weight").alias("weight"))
    )
    grids = scratch_table(_build_grids(counts, grid_size))

    kernels = lookup_join(counts, grids, "group")
    if bins_per_bandwidth:
        bin_index = floor((col("value") - col("start")) / col("h") * bins_per_bandwidth)
        bin_aggregates = alias_columns(
            value=weighted_mean("value", "weight"), weight=F.sum("weight")
        )
        kernels = kernels.groupBy(*grids.columns, bin_index.alias("bin")).agg(
            *bin_aggregates
        )

    z = (_grid_position() - col("value")) / col("h")
    kernel_sums = (
        kernels.withColumn(
            "grid_index", explode(_grid_indexes_within_cutoff(grid_size))
        )
        .groupBy("group", "grid_index")
        .agg(F.sum(col("weight") * exp(-z * z / 2)).alias("height"))
    )
    grid_points = grids.withColumn(
        "grid_index", explode(sequence(lit(0), lit(grid_size - 1)))
    )
    density = zeroifnull("height") / (col("n") * col("h") * math.sqrt(2 * math.pi))
    return grid_points.join(kernel_sums, ["group", "grid_index"], "left").select(
        col("group").alias(group_col),
        "grid_index",
        *alias_columns(x=_grid_position(), density=density),
    )


def _build_grids(counts: DataFrame, grid_size: int) -> DataFrame:
    """Compute each group's sample size ``n``, bandwidth ``h``, and grid ``start`` and ``step``."""
    means = counts.groupBy("group").agg(weighted_mean("value", "weight").alias("mean"))
    sum_of_squares = F.sum(col("weight") * (col("value") - col("mean")) ** 2)
    n = F.sum("weight")
    low = F.min("value")
    high = F.max("value")
    h = when(low < high, sqrt(sum_of_squares / (n - 1)) * n**-0.2)
    start = low - _GRID_MARGIN * h
    end = high + _GRID_MARGIN * h
    grid = alias_columns(n=n, h=h, start=start, step=(end - start) / (grid_size - 1))
    return (
        lookup_join(counts, means, "group")
        .groupBy("group")
        .agg(*grid)
        .filter(col("h") > 0)
    )


def _grid_position() -> Column:
    return col("start") + col("grid_index") * col("step")


def _grid_indexes_within_cutoff(grid_size: int) -> Column:
    centre = (col("value") - col("start")) / col("step")
    radius = _KERNEL_CUTOFF * col("h") / col("step")
    first = greatest(floor(centre - radius), lit(0))
    last = least(ceil(centre + radius), lit(grid_size - 1))
    return sequence(first.cast("int"), last.cast("int"))
