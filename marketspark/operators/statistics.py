"""Exact descriptive statistics of numeric columns."""

from collections.abc import Iterable, Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from marketspark.functions.values import alias_columns, fast_round
from marketspark.operators.joins import lookup_join
from marketspark.operators.ordered import quantile, value_positions
from marketspark.session import (
    clone_session,
    get_shuffle_partitions,
    get_conf_bytes,
    create_small_dataframe,
)
from marketspark.sources.workspace import ScratchTables, materialize

# Values that agree to this many decimals share a rank.
_RANK_DECIMALS = 6
VALUES_PER_TASK = 1 << 19
# Approximate size of a value in a compressed file or shuffle. It is several times larger in memory.
_VALUE_BYTES = 16
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)


def summary_rows(rows: DataFrame, summaries: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass, even for empty input."""
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: count, mean, sample standard deviation, min, max and quartiles."""
    numeric_df = materialize(_cast_to_double(rows, columns))
    moments = summary_rows(numeric_df, map(_moments, columns))
    long_df = numeric_df.unpivot([], list(columns), "variable", "value")
    quartile_exprs = {
        f"p{percent}": quantile("value", percent / 100) for percent in (25, 50, 75)
    }
    positions = value_positions(long_df, ["variable"], "value")
    quartiles = positions.groupBy("variable").agg(*alias_columns(**quartile_exprs))
    return moments.join(quartiles, "variable", "left").select(
        "variable",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of columns, over complete rows.

    Ties get their average rank. Correlations with a constant column are null. Ranking explodes
    each value into a row, so the partition count scales with the input to keep task size bounded.
    """
    complete_df = drop_incomplete_rows(_cast_to_double(rows, columns))
    rank_session = _small_partition_session(rows.sparkSession)
    with ScratchTables(rank_session) as scratch:
        indexed_df = scratch.table(
            complete_df.withColumn("_row", monotonically_increasing_id()),
            maxRecordsPerFile=ceil(VALUES_PER_TASK / len(columns)),
        )
        summary = indexed_df.agg(*map(_moments, columns)).first()
        n_tasks = ceil(sum(moments.n_values for moments in summary) / VALUES_PER_TASK)
        rank_session.conf.set(
            "spark.sql.shuffle.partitions",
            max(n_tasks, get_shuffle_partitions(rank_session)),
        )
        pearson_df = _pearson(
            indexed_df.withColumns(_z_scores(summary)), columns, "pearson"
        )
        spearman_df = _pearson(_centred_ranks(indexed_df, columns), columns, "spearman")
        pairs = pearson_df.join(spearman_df, ["variable_a", "variable_b"])
        return create_small_dataframe(rows.sparkSession, pairs.schema, pairs.collect())


def standardize(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to mean 0 and sample standard deviation 1. Constant columns become 0."""
    return rows.withColumns(_z_scores(rows.agg(*map(_moments, columns)).first()))


def drop_incomplete_rows(numeric_df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows containing a null or NaN. All columns except ``keys`` must be doubles.

    ``dropna`` builds one predicate over all columns, from which the optimizer infers exponentially
    many constraints. Using one predicate per column keeps planning tractable for wide tables.
    """
    # In Spark, NaN is greater than every number.
    checks = dict.fromkeys(numeric_df.columns, "< double('NaN')") | dict.fromkeys(
        keys, "IS NOT NULL"
    )
    return numeric_df.filter(
        " AND ".join(f"`{name}` {check}" for name, check in checks.items())
    )


def _cast_to_double(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*[col(column).cast("double") for column in columns])


def _moments(column: str) -> Column:
    return struct(
        *alias_columns(
            variable=lit(column),
            n_values=count(column),
            mean_value=avg(column),
            std_value=stddev_samp(column),
            min_value=F.min(column),
            max_value=F.max(column),
        )
    )


def _z_scores(summary: Sequence[Row]) -> dict[str, Column]:
    def z_score(moments: Row) -> Column:
        if moments.min_value == moments.max_value:
            return lit(0.0)
        return (col(moments.variable) - moments.mean_value) / moments.std_value

    return {moments.variable: z_score(moments) for moments in summary}


def _small_partition_session(spark: SparkSession) -> SparkSession:
    """Clone the session to coalesce only up to ``VALUES_PER_TASK`` and split skewed partitions."""
    max_bytes = VALUES_PER_TASK * _VALUE_BYTES
    size_conf = {
        key: min(get_conf_bytes(spark, key), max_bytes)
        for key in _PARTITION_SIZE_SETTINGS
    }
    return clone_session(
        spark, size_conf | {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2}
    )


def _centred_ranks(indexed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its rank minus the mean rank."""
    long_df = indexed_df.select(
        "_row", posexplode(array(*columns)).alias("variable", "value")
    )
    long_df = long_df.withColumn("value", fast_round("value", _RANK_DECIMALS))
    rank = (col("n_below") + (col("n_equal") - col("n_values")) / 2).alias("rank")
    ranks = value_positions(long_df, ["variable"], "value").select(
        "variable", "value", rank
    )
    # Repartition to skip map-side aggregation: a join task rarely holds two ranks of the same row.
    ranked = lookup_join(long_df, ranks, ["variable", "value"]).repartition("_row")
    pivot_exprs = [
        F.max(when(col("variable") == i, col("rank"))) for i in range(len(columns))
    ]
    return ranked.groupBy("_row").agg(*pivot_exprs).toDF("_row", *columns)


def _pearson(centred_df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Compute Pearson correlations from sums of products. The columns must have mean 0."""
    sums = [
        expr(
            f"""struct('{a}' AS variable_a, '{b}' AS variable_b, sum(`{a}` * `{b}`) AS ab,
                       sum(`{a}` * `{a}`) AS aa, sum(`{b}` * `{b}`) AS bb)"""
        )
        for a, b in combinations(sorted(columns), 2)
    ]
    r = try_divide("ab", sqrt(col("aa") * col("bb")))
    clamped = when(F.abs(r) > 1, signum(r)).otherwise(r)
    return summary_rows(centred_df, sums).select(
        "variable_a", "variable_b", clamped.alias(name)
    )
