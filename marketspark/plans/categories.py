"""Product economics aggregated by English category name. Products are weighted equally."""

from collections.abc import Callable, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    product,
    skewness,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from marketspark.functions.values import quoted, fast_round, total
from marketspark.operators.joins import union_by_name
from marketspark.operators.mergeable import MergeableAggregate, aggregate_by_key
from marketspark.operators.ordered import column_medians
from marketspark.sources.workspace import materialize

AggregateSpec = Callable[[str], Column] | MergeableAggregate


def _skewness(column: str) -> Column:
    n = count(column).cast("double")
    return when(n > 2, zeroifnull(skewness(column)) * sqrt(n * (n - 1)) / (n - 2))


# Aggregates with fixed-size state. Dispersion and skewness are sample statistics.
_AGGREGATE_FUNCTIONS: dict[str, AggregateSpec] = {
    "mean": avg,
    "sum": total,
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "var": var_samp,
    "sem": lambda column: try_divide(stddev_samp(column), sqrt(count(column))),
    "skew": _skewness,
    "prod": lambda column: coalesce(product(column), lit(1.0)),
    "count": count,
    "size": lambda column: count("*"),
}
AGGREGATES = (*_AGGREGATE_FUNCTIONS, "median", "nunique")

# "nunique" rounds to this many decimals before counting distinct values.
_DISTINCT_DECIMALS = 6


def summary(
    product_economics: DataFrame, aggregate: str | AggregateSpec = "mean"
) -> DataFrame:
    """Aggregate every numeric product column by category; ``quantity`` is always summed.

    ``aggregate`` is one of ``AGGREGATES``, a function from a column name to a Spark aggregate, or
    a pandas-based ``MergeableAggregate`` for aggregations that Spark cannot express.
    """
    summary_df = _summarise(_select_measures(product_economics, [aggregate]), aggregate)
    return summary_df.toDF("category", *_numeric_columns(product_economics))


def summaries(product_economics: DataFrame, aggregates: Sequence[str]) -> DataFrame:
    """Union the ``summary`` of each named aggregate, labelled by the ``agg`` column."""
    measures_df = _select_measures(product_economics, aggregates)
    labelled = union_by_name(
        _summarise(measures_df, name).withColumn("agg", lit(name))
        for name in aggregates
    )
    reordered = labelled.select("category", "agg", *measures_df.columns[1:])
    return reordered.toDF("category", "agg", *_numeric_columns(product_economics))


def column_report(
    product_economics: DataFrame, category_summary: DataFrame
) -> DataFrame:
    """Report each product column's non-null count and, if numeric, summary value per category."""
    names = [
        name
        for name in product_economics.columns
        if name not in ("product_id", "category")
    ]
    counts = array(*[count(quoted(name)) for name in names]).alias("n_values")
    values = [
        col(quoted(n)) if n in category_summary.columns else lit(None) for n in names
    ]
    summary_values = array(*[value.cast("double") for value in values]).alias(
        "summary_value"
    )
    counts_df = product_economics.groupBy("category").agg(
        lit(names).alias("column_name"), counts
    )
    joined_df = counts_df.join(
        category_summary.select("category", summary_values), "category"
    )
    return joined_df.select("category", inline(arrays_zip(*joined_df.columns[1:])))


def _select_measures(
    products: DataFrame, aggregates: Sequence[str | AggregateSpec]
) -> DataFrame:
    """Select the category and numeric columns, with NaN as null and aliases that need no quoting."""
    for aggregate in aggregates:
        if isinstance(aggregate, str) and aggregate not in AGGREGATES:
            raise ValueError(
                f"unknown aggregate {aggregate!r}; choose from {AGGREGATES}"
            )

    def clean_measure(index: int, name: str) -> Column:
        value = col(quoted(name))
        return (
            value
            if name == "quantity"
            else when(~isnan(value), value).alias(f"m{index}")
        )

    measures = starmap(clean_measure, enumerate(_numeric_columns(products)))
    measures_df = products.where(col("category").isNotNull()).select(
        "category", *measures
    )
    is_single_pass = len(aggregates) == 1 and (
        callable(aggregates[0]) or aggregates[0] in _AGGREGATE_FUNCTIONS
    )
    return measures_df if is_single_pass else materialize(measures_df)


def _summarise(rows: DataFrame, aggregate: str | AggregateSpec) -> DataFrame:
    columns = rows.columns[1:]
    measures = [column for column in columns if column != "quantity"]
    by_category = rows.groupBy("category")
    quantity = F.sum("quantity").alias("quantity")
    if aggregate == "median":
        medians = column_medians(rows, ["category"], measures)
        result = by_category.agg(quantity).join(medians, "category")
    elif aggregate == "nunique":
        result = by_category.agg(quantity).join(
            _distinct_counts(rows, measures), "category"
        )
    elif isinstance(aggregate, MergeableAggregate):
        aggregated_df = aggregate_by_key(rows, "category", measures, aggregate)
        result = by_category.agg(quantity).join(aggregated_df, "category")
    else:
        agg_func = aggregate if callable(aggregate) else _AGGREGATE_FUNCTIONS[aggregate]
        result = by_category.agg(
            quantity, *[agg_func(c).cast("double").alias(c) for c in measures]
        )
    return result.select("category", *columns)


def _distinct_counts(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    long_df = rows.unpivot("category", measures, "measure", "value").dropna()
    distinct_df = long_df.withColumn(
        "value", fast_round("value", _DISTINCT_DECIMALS)
    ).distinct()
    counts = [
        count_if(col("measure") == name).cast("double").alias(name) for name in measures
    ]
    return distinct_df.groupBy("category").agg(*counts)


def _numeric_columns(rows: DataFrame) -> list[str]:
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name != "product_id"]
