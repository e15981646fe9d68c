"""Tests comparing mergeable Python aggregates with pandas group-by results."""

import operator

import numpy as np
import pandas as pd
import pytest

from marketspark.operators import mergeable
from marketspark.operators.mergeable import (
    MergeableAggregate,
    mean_of_largest,
    aggregate_by_key,
)
from marketspark.plans import categories, products
from tests.support import (
    assert_rows,
    run_sql_definition,
    get_executed_plan,
    frame,
    settings,
)


def make_skewness_aggregator() -> MergeableAggregate:
    def finalize(power_sums: np.ndarray) -> float | None:
        n, mean, mean_square, mean_cube = power_sums[0], *(
            power_sums[1:] / max(power_sums[0], 1)
        )
        variance = mean_square - mean**2
        third_moment = mean_cube - 3 * mean * mean_square + 2 * mean**3
        if n < 3:
            return None
        return (
            0.0
            if variance < 1e-9
            else third_moment / variance**1.5 * np.sqrt(n * (n - 1)) / (n - 2)
        )

    return MergeableAggregate(
        lambda batch: np.vander(batch.dropna(), 4, True).sum(0), operator.add, finalize
    )


def test_category_summary_with_custom_aggregate_matches_pandas(sample, sample_dir):
    economics_pdf = run_sql_definition("product_economics", sample_dir)
    grouped = (
        economics_pdf.select_dtypes("number")
        .astype(float)
        .groupby(economics_pdf.category)
    )
    expected = grouped.agg(dict.fromkeys(grouped.obj, "skew") | {"quantity": "sum"})
    summary_df = categories.summary(
        products.economics(sample), make_skewness_aggregator()
    )
    assert summary_df.columns[1:] == list(expected)
    assert_rows(summary_df, expected.replace(np.nan, None).itertuples(), 1e-6)


@pytest.mark.parametrize("name", ["sem", "skew", "prod", "size"])
def test_additional_named_aggregates_match_pandas(spark, name):
    values = {
        "varied": [1.0, 2.0, 7.0, None],
        "level": [3.0] * 3,
        "one": [2.0],
        "none": [None],
    }
    rows = [(category, value, 1) for category in values for value in values[category]]
    df = frame(spark, "category string, price double, quantity long", rows)
    expected = df.toPandas().groupby("category").agg({"price": name, "quantity": "sum"})
    assert_rows(
        categories.summary(df, name), expected.replace(np.nan, None).itertuples()
    )


@pytest.mark.parametrize("groups_held", [2, 10_000])
def test_aggregates_in_batches_and_shuffles_only_partial_states(
    spark, monkeypatch, groups_held
):
    monkeypatch.setattr(mergeable, "_GROUPS_HELD", groups_held)
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "nullif(id % 3, 2) AS `a.key`", "id AS `key`"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3000"}):
        max_batch_size_df = aggregate_by_key(
            df, "a.key", ["key"], MergeableAggregate(len, max, float)
        )
        assert_rows(max_batch_size_df, [(0, 1000), (1, 1000), (None, 1000)])
        top_k_mean_df = aggregate_by_key(df, "a.key", ["key"], mean_of_largest(3))
        assert_rows(top_k_mean_df, [(0, 59_994), (1, 59_995), (None, 59_996)])
    assert (
        "Exchange" not in get_executed_plan(top_k_mean_df).rpartition("MapInArrow")[2]
    )


def test_missing_values_are_passed_as_nan_and_returned_as_null(spark):
    df = frame(
        spark, "k string, n int, x double", [("a", None, None), ("a", 2, float("nan"))]
    )
    assert_rows(
        aggregate_by_key(df, "k", ["n", "x"], mean_of_largest(5)), [("a", 2, None)]
    )
    null_count_agg = MergeableAggregate(
        lambda batch: pd.isna(batch).sum(), operator.add, float
    )
    assert_rows(aggregate_by_key(df, "k", ["n", "x"], null_count_agg), [("a", 1, 2)])
