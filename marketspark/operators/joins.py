"""Equi-joins that stay parallel when the join key is skewed.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
come directly from a shuffle and nothing downstream relies on the join's partitioning. An input that
was just grouped by the key, or a later operation on the same key, silently disables this.
``lookup_join`` joins on a copy of the key that Spark cannot relate to any existing partitioning, so
a hot key can always be split. Nothing here forces a broadcast: Spark chooses one if a side is small.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct, when

from marketspark.session import get_shuffle_partitions


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Null keys never match. ``how`` is "inner", "left", "left_semi" or "left_anti".
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_copies = [when(col(key).isNotNull(), col(key)) for key in keys]
    return _join_on_key_copies(rows, table, keys, key_copies, how)


def null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, but treat null keys as equal, as ``groupBy`` does."""
    return _join_on_key_copies(rows, table, on, [struct(*on)], how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], salts: int | Column = 16
) -> DataFrame:
    """Perform a salted inner join, for keys with many rows on both sides.

    AQE does not split a key whose input is small, however large its output. Salting spreads each
    key over ``salts`` tasks, at the cost of replicating ``table`` that many times. ``salts`` may
    vary by key, provided it depends only on the ``on`` columns.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(salts)))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), lit(salts - 1))))
    return fan_out_join(salted, replicated, [*on, "_salt"]).drop("_salt")


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join exploded rows when the output is far larger than the input.

    Spark plans a join from input sizes before the explode, so it would broadcast one side or
    coalesce partitions. This forces a sort-merge join with a fixed partition count instead.
    """
    repartitioned = left.repartition(get_shuffle_partitions(left.sparkSession), *on)
    return repartitioned.join(right.hint("merge"), list(on))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_on_key_copies(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_copies: Sequence[Column],
    how: str,
) -> DataFrame:
    join_keys = {
        f"_join_key_{index}": key_copy for index, key_copy in enumerate(key_copies)
    }
    left = rows.withColumns(join_keys)
    right = table.withColumns(join_keys).drop(*keys)
    return left.join(right, list(join_keys), how).drop(*join_keys)
