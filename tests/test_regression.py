"""Tests that compare regression and effect estimates with NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from marketspark.models import queries
from marketspark.models.score_factors import ORDER_FEATURES
from marketspark.operators.effects import fit_additive_effects
from marketspark.operators.linear_fit import UnfittableError, triangular_factor
from marketspark.operators.regression import (
    fit_terms,
    fit_lines_by_group,
    significant_coefficients,
    significant_terms,
    significant_terms_with_factor,
    extract_model_terms,
)
from tests import brute_force
from tests.support import (
    assert_rows,
    connect_duckdb,
    run_sql_definition,
    frame,
    list_scratch_dirs,
)

REGRESSION_SCHEMA = "y double, a double, b double"


def rank_significant_terms(names, coefs, p_values, alpha=0.05):
    terms = [
        term for term in zip([*names, "Intercept"], p_values, coefs) if term[1] < alpha
    ]
    ranked = sorted(terms, key=lambda term: -term[2])
    return [(*term, rank) for rank, term in enumerate(ranked, start=1)]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_review_score_linear_regression(spark, data_dir):
    training_pdf = run_sql_definition("order_training_distance", data_dir)
    reference_fit = brute_force.least_squares(
        training_pdf[list(ORDER_FEATURES)], training_pdf.review_score
    )
    expected = rank_significant_terms(ORDER_FEATURES, *reference_fit)
    assert_rows(queries.significant_coefficients(spark, data_dir), expected, 1e-7)


def test_star_rating_logistic_regression(spark, sample_dir):
    training_pdf = run_sql_definition("order_training_distance", sample_dir)
    expected = [
        (target, *term)
        for target in ("dim_is_one_star", "dim_is_five_star")
        for term in rank_significant_terms(
            ORDER_FEATURES,
            *brute_force.logistic(
                training_pdf[list(ORDER_FEATURES)], training_pdf[target]
            ),
        )
    ]
    assert_rows(
        queries.significant_coefficients_logit(spark, sample_dir), expected, 1e-7
    )


def test_category_regression(spark, data_dir):
    training_pdf = run_sql_definition("product_training", data_dir)
    training_pdf = training_pdf[
        ["review_score", "wait_time", "price", "category"]
    ].dropna()
    design = pd.get_dummies(
        training_pdf.drop(columns="review_score"), prefix_sep="=", drop_first=True
    )
    expected = rank_significant_terms(
        design.columns, *brute_force.least_squares(design, training_pdf.review_score)
    )
    assert_rows(queries.category_score_coefficients(spark, data_dir), expected, 1e-7)


def test_high_cardinality_factor_matches_dummy_encoded_fit(spark):
    rng = np.random.default_rng(7)
    levels = np.concatenate([np.arange(2000), rng.integers(0, 2000, 3000), [0] * 50])
    features = rng.normal(size=(len(levels), 2)) + levels[:, None] % 7
    outcome = features @ (1, -2) + 9 * (levels % 97 == 1) + rng.normal(size=len(levels))
    pdf = pd.DataFrame(features, columns=["a", "b"]).assign(
        g=[f"{n:04}" for n in levels]
    )
    design = pd.get_dummies(pdf, prefix_sep="=", drop_first=True)
    expected = rank_significant_terms(
        design.columns, *brute_force.least_squares(design, outcome)
    )
    df = frame(
        spark, f"{REGRESSION_SCHEMA}, g string", zip(outcome, pdf.a, pdf.b, pdf.g)
    )
    assert_rows(significant_terms_with_factor(df, "y", ["a", "b"], "g"), expected, 1e-7)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="no rows"),
        pytest.param([(1, 1, 0), (2, 3, 0), (4, 2, 1)], id="as many rows as terms"),
        pytest.param(
            [(n, 0.1 * (n % 3), n % 3) for n in range(20)], id="constant per level"
        ),
    ],
)
def test_factor_regression_raises_on_degenerate_data(spark, rows):
    df = frame(spark, REGRESSION_SCHEMA, [tuple(map(float, row)) for row in rows])
    with pytest.raises(UnfittableError):
        significant_terms_with_factor(df, "y", ["a"], "b")


def test_binomial_regression_rejects_non_binary_labels(spark):
    df = frame(
        spark,
        REGRESSION_SCHEMA,
        [(float(n % 3), float(n), float(n % 5)) for n in range(20)],
    )
    with pytest.raises(ValueError, match="0 or 1"):
        significant_coefficients(df, "y", ["a", "b"], family="binomial")


def test_non_converging_effects_raise_and_clean_up_iteration_output(spark):
    rows = [(0, 0, 1, float("inf")), (0, 1, 1, 1.0)]
    cells_df = frame(spark, "a int, b int, n int, outcome_sum double", rows)
    dirs_before = list_scratch_dirs(spark)
    with pytest.raises(UnfittableError, match="stopped converging"):
        fit_additive_effects(cells_df, "a", "b", penalty=1, tolerance=0.1)
    assert len(list_scratch_dirs(spark) - dirs_before) == 1


def test_alpha_is_configurable_and_incomplete_rows_are_dropped(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12, 2))
    outcome = 3 - 2 * features[:, 0] + rng.normal(size=12)
    complete_rows = np.column_stack([outcome, features]).tolist()
    df = frame(
        spark,
        REGRESSION_SCHEMA,
        [*complete_rows, (None, 1.0, 1.0), (9.0, float("nan"), 1.0)],
    )
    reference_fit = brute_force.least_squares(features, outcome)
    for alpha, n_terms in [(0.05, 2), (1.0, 3)]:
        expected = rank_significant_terms(["a", "b"], *reference_fit, alpha)
        assert len(expected) == n_terms
        assert_rows(
            significant_coefficients(df, "y", ["a", "b"], alpha=alpha), expected, 1e-7
        )


@pytest.mark.parametrize(
    ("family", "rows"),
    [
        pytest.param("gaussian", [], id="no rows"),
        pytest.param(
            "gaussian", [(1, 1, 2), (2, 3, 1), (4, 2, 7)], id="as many rows as terms"
        ),
        pytest.param(
            "gaussian", [(n % 3, n, 0.1 * n + 7) for n in range(20)], id="collinear"
        ),
        pytest.param("gaussian", [(n % 3, n, 0.1) for n in range(20)], id="constant"),
        pytest.param(
            "binomial", [(n > 9, n, n % 3) for n in range(20)], id="separated"
        ),
        pytest.param(
            "binomial", [(n % 2 or n < 4, n, n < 4) for n in range(20)], id="partly so"
        ),
        pytest.param("binomial", [(0, n, n % 3) for n in range(20)], id="one class"),
    ],
)
def test_regression_raises_on_degenerate_data(spark, family, rows):
    df = frame(spark, REGRESSION_SCHEMA, [tuple(map(float, row)) for row in rows])
    with pytest.raises(UnfittableError):
        significant_coefficients(df, "y", ["a", "b"], family=family)


@pytest.fixture(scope="module")
def coin_flips():
    """Return rows with a binary label and two features. Only the first feature is predictive."""
    rng = np.random.default_rng(2)
    features = rng.normal(size=(400, 2))
    return np.column_stack([features[:, 0] + rng.logistic(size=400) > 0, features])


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_terms_match_spark_ml_model(spark, coin_flips, family):
    df = frame(spark, REGRESSION_SCHEMA, coin_flips.tolist())
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    model = GeneralizedLinearRegression(labelCol="y", family=family, tol=1e-10).fit(
        assembled_df
    )
    expected = significant_terms(
        spark, extract_model_terms(model, ["a", "b"]), alpha=1
    ).collect()
    result = significant_coefficients(df, "y", ["a", "b"], family=family, alpha=1)
    assert_rows(result, expected, 1e-7)


@pytest.mark.parametrize(
    ("family", "fit"),
    [("gaussian", brute_force.least_squares), ("binomial", brute_force.logistic)],
)
def test_fit_is_numerically_stable_with_many_extreme_outliers(
    spark, coin_flips, family, fit
):
    rows = np.vstack([coin_flips, [(n % 4 == 0, 1e6, 1e6) for n in range(200)]])
    outcome, a, b = rows.T
    # Reparameterize the reference model in terms of a - b and b to avoid near-collinearity.
    (diff_coef, scaled_b_coef, intercept), _ = fit(
        np.column_stack([a - b, b / 1e6]), outcome
    )
    terms = fit_terms(
        frame(spark, REGRESSION_SCHEMA, rows.tolist()), "y", ["a", "b"], family
    )
    expected = [intercept, diff_coef, scaled_b_coef / 1e6 - diff_coef]
    assert [term.coef for term in terms] == pytest.approx(expected, rel=1e-7)


def test_triangular_factors_merge_across_many_partitions(spark):
    df = spark.range(0, 100, 1, 150).selectExpr("1d AS one", "double(id) AS x")
    factor = triangular_factor(df)
    assert np.allclose(factor.T @ factor, [[100, 4950], [4950, 328_350]])


def test_fit_lines_by_group_handles_degenerate_groups(spark):
    rows = [
        *[("flat", float(x), 4, 3) for x in range(4)],
        *[("steep", 1e6 + x / 1024, 5 - x, 2) for x in range(4)],
        *[("upright", 0.1, y, 7) for y in range(4)],
    ]
    points_df = frame(spark, "g string, x double, y int, copies int", rows)
    lines_df = fit_lines_by_group(points_df, "g", "x", "y", "copies")
    assert_rows(
        lines_df, [("flat", 12, 0, 4, 0, None), ("steep", 8, -1024, 1024e6 + 5, 0, 1)]
    )


def test_seller_and_product_effects_are_conditionally_optimal(spark, data_dir):
    distinct_items_sql = (
        "SELECT DISTINCT order_id, seller_id, product_id FROM order_items"
    )
    observations_sql = f"SELECT t.*, review_score FROM ({distinct_items_sql}) t JOIN order_reviews USING (order_id)"
    observations = connect_duckdb(data_dir).sql(observations_sql).df().dropna()
    result = queries.seller_product_score_effects(spark, data_dir).toPandas()
    effects_by_type = dict(
        iter(result.set_index("entity_id").sort_index().groupby("entity_type"))
    )
    scores = observations.review_score.astype(float)
    for entity_type, other_type in [("seller", "product"), ("product", "seller")]:
        ids = observations[f"{entity_type}_id"]
        actual = effects_by_type[entity_type]
        residuals = (
            scores
            - scores.mean()
            - observations[f"{other_type}_id"].map(effects_by_type[other_type].effect)
        )
        counts = residuals.groupby(ids).size()
        assert actual.n_observations.to_dict() == counts.to_dict()
        assert np.allclose(actual.review_score, scores.groupby(ids).mean())
        assert np.allclose(
            actual.effect,
            residuals.groupby(ids).sum() / (counts + 10),
            rtol=0,
            atol=0.01,
        )
