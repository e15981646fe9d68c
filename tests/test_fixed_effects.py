"""Test absorbed fixed effects and clustered standard errors against NumPy dummy-variable fits."""

import math

import numpy as np
import pandas as pd
import pytest

from marketspark.definitions import build_definition_sql
from marketspark.models import queries
from marketspark.models.score_factors import ORDER_FEATURES, WAIT_AND_BASKET_FEATURES
from marketspark.operators import absorption
from marketspark.operators.fixed_effects import fit_fixed_effects
from marketspark.operators.linear_fit import UnfittableError
from marketspark.operators.regression import fit_terms
from marketspark.session import clone_session
from tests.brute_force import fit_with_clustered_errors
from tests.support import (
    assert_rows,
    connect_duckdb,
    run_sql_definition,
    recorded_stages,
    list_scratch_dirs,
    run_concurrently,
)


def p_value(coef: float, error: float) -> float:
    return math.erfc(abs(coef) / error / math.sqrt(2))


def fit_with_dummy_variables(pdf, label, features, factors, cluster, family="binomial"):
    """Return feature coefficients, clustered standard errors and the informative row count."""
    while family == "binomial":
        has_variation = np.all(
            [pdf.groupby(f)[label].transform("nunique") > 1 for f in factors], axis=0
        )
        if has_variation.all():
            break
        pdf = pdf[has_variation]
    dummies = [pd.get_dummies(pdf[f], drop_first=f != factors[0]) for f in factors]
    design_matrix = np.hstack([pdf[list(features)].astype(float), *dummies])
    coefs, std_errors = fit_with_clustered_errors(
        design_matrix, pdf[label], pdf[cluster], family
    )
    return coefs[: len(features)], std_errors[: len(features)], len(pdf)


def panel(n_rows: int, n_levels: int, seed: int = 0) -> pd.DataFrame:
    """Generate a panel with ``a`` correlated with the fixed effects and 1/3 of rows in one cluster."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.integers(0, n_levels, (n_rows, 3)), columns=["f", "g", "h"])
    effect = np.sin(pdf.f) + np.cos(3 * pdf.g) / 2
    pdf["a"], pdf["b"] = rng.normal(size=n_rows) + effect, rng.normal(900, 50, n_rows)
    pdf["amount"] = pdf.a / 2 - (pdf.b - 900) / 200 + effect + rng.logistic(size=n_rows)
    cluster_ids = rng.integers(-n_rows // 8, n_rows // 4, n_rows).clip(0)
    return pdf.assign(y=(pdf.amount > 0).astype(int), cluster=cluster_ids)


def assert_fit(fit, expected) -> None:
    coefs, std_errors, n_rows = expected
    assert fit.n_rows == n_rows
    assert fit.coefs == pytest.approx(coefs, rel=1e-6)
    assert fit.std_errors == pytest.approx(std_errors, rel=1e-6)


CROSSED_PANEL = panel(9000, 1000)
CHAINED_PANEL = panel(400, 6, seed=1).eval("g = f + g % 2").eval("n = 1 + h % 3")
# Each case is (expression for a third feature, factors, expected error message).
INVALID_FIT_CASES = [
    ("2 * a - b", "fg", "follows from"),
    ("f + g * g", "fg", "follows from"),
    ("a * 0", "f", "follows from"),
    ("amount", "f", "separate"),
    ("(amount > 2) * 1", "f", "separate"),
    ("a / 0", "f", "infinite"),
]


@pytest.fixture(scope="module")
def fits(spark, sample_dir):
    def fit_case(case):
        if case == "query":
            return queries.one_star_fixed_effects(spark, sample_dir)
        if case == "crossed":
            df = spark.createDataFrame(CROSSED_PANEL)
            return fit_fixed_effects(df, "y", "ab", "fg", cluster="cluster")
        if case == "chained":
            pdf_with_nans = pd.concat(
                [CHAINED_PANEL, CHAINED_PANEL[:5].assign(a=np.nan)]
            )
            no_broadcast_session = clone_session(
                spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
            )
            df = no_broadcast_session.createDataFrame(pdf_with_nans)
            return fit_fixed_effects(
                df, "amount", "ab", "fgh", family="gaussian", copies="n"
            )
        df = spark.createDataFrame(panel(300, 4).eval(f"c = {case[0]}")).coalesce(1)
        return fit_fixed_effects(df, "y", "abc", case[1])

    initial_scratch_dirs = list_scratch_dirs(spark)
    futures = run_concurrently(
        fit_case, ["query", "crossed", "chained", *INVALID_FIT_CASES]
    )
    assert list_scratch_dirs(spark) == initial_scratch_dirs
    return futures


def test_fit_with_two_high_cardinality_factors_and_skewed_clusters(fits):
    fit = fits["crossed"].result()
    assert_fit(fit, fit_with_dummy_variables(CROSSED_PANEL, "y", "ab", "fg", "cluster"))
    assert fit.n_rows < len(CROSSED_PANEL)


def test_linear_fit_with_three_weakly_connected_factors_and_frequency_weights(fits):
    expanded_pdf = CHAINED_PANEL.loc[
        CHAINED_PANEL.index.repeat(CHAINED_PANEL.n)
    ].assign(cluster=range(CHAINED_PANEL.n.sum()))
    expected = fit_with_dummy_variables(
        expanded_pdf, "amount", "ab", "fgh", "cluster", "gaussian"
    )
    assert_fit(fits["chained"].result(), expected)


@pytest.mark.parametrize("case", INVALID_FIT_CASES, ids=lambda case: case[0])
def test_raises_on_collinearity_separation_or_infinite_features(fits, case):
    with pytest.raises(UnfittableError, match=case[2]):
        fits[case].result()


def test_sweeps_do_not_shuffle_rows_when_level_spans_all_blocks(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(absorption, "BLOCK_ROWS", 200_000)
    pdf = panel(40_000, 30, seed=3)
    pdf.loc[pdf.f < 10, "f"] = 0
    df = spark.createDataFrame(pdf)
    with recorded_stages(spark) as stages:
        fit = fit_fixed_effects(df, "y", "ab", "fg", cluster="cluster")
    assert_fit(fit, fit_with_dummy_variables(pdf, "y", "ab", "fg", "cluster"))
    bytes_written = sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    )
    assert 0 < bytes_written < 300 * len(pdf)


def test_raises_when_no_rows_remain_after_dropping_constant_levels(spark, empty_dir):
    pdf = pd.DataFrame(
        {"f": [0, 1, 1, 2, 2], "g": [0, 0, 1, 1, 2], "y": [0, 1, 0, 1, 0]}
    )
    with pytest.raises(UnfittableError, match="no row"):
        fit_fixed_effects(spark.createDataFrame(pdf.assign(a=1.0)), "y", "a", "fg")
    with pytest.raises(UnfittableError, match="no row"):
        queries.one_star_fixed_effects(spark, empty_dir)


def test_one_star_fit_with_seller_and_zip_effects_matches_reference(fits, sample_dir):
    pairs = connect_duckdb(sample_dir).sql(
        f"""SELECT reviewed.*, seller_id, customer_zip_code_prefix AS zip
            FROM ({build_definition_sql("order_training")}) reviewed
            JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) USING (order_id)
            JOIN market_orders USING (order_id) JOIN customers USING (customer_id)"""
    )
    fit_args = (
        "dim_is_one_star",
        WAIT_AND_BASKET_FEATURES,
        ["seller_id", "zip"],
        "order_id",
    )
    *fit, n_pairs = fit_with_dummy_variables(pairs.df().dropna(), *fit_args)
    terms = [
        (name, p_value(*stats), *stats)
        for name, *stats in zip(WAIT_AND_BASKET_FEATURES, *fit)
    ]
    ranked_terms = sorted(
        (term for term in terms if term[1] < 0.05), key=lambda term: -term[2]
    )
    result_df = fits["query"].result()
    assert result_df.columns == [
        "variable",
        "p_value",
        "coef",
        "std_error",
        "coef_rank",
        "n_pairs",
    ]
    assert_rows(
        result_df,
        [(*term, rank, n_pairs) for rank, term in enumerate(ranked_terms, 1)],
        1e-7,
    )


@pytest.mark.parametrize(
    ("family", "label"), [("gaussian", "amount"), ("binomial", "y")]
)
def test_clustered_standard_errors_with_skewed_clusters(spark, family, label):
    pdf = panel(3000, 10, seed=2).assign(c=lambda x: np.sin(x.index))
    pdf.loc[pdf.cluster == 0, "b"] = 1e5
    df = spark.createDataFrame(pdf)
    df = df.unionByName(df.limit(9).drop("cluster"), allowMissingColumns=True)
    terms = fit_terms(df, label, ["a", "b", "c"], family, cluster="cluster")
    design_matrix = pdf.assign(one=1)[["one", "a", "b", "c"]]
    coefs, std_errors = fit_with_clustered_errors(
        design_matrix, pdf[label], pdf.cluster, family
    )
    assert [term.coef for term in terms] == pytest.approx(coefs, rel=1e-6)
    assert [term.p_value for term in terms] == pytest.approx(
        [*map(p_value, coefs, std_errors)], 1e-5
    )


def test_review_score_regression_clustered_by_order(spark, sample_dir):
    pdf = run_sql_definition("order_training_distance", sample_dir).assign(Intercept=1)
    term_names = ["Intercept", *ORDER_FEATURES]
    fit = fit_with_clustered_errors(
        pdf[term_names], pdf.review_score, pdf.order_id, "gaussian"
    )
    terms = [
        (name, p_value(coef, std_error), coef)
        for name, coef, std_error in zip(term_names, *fit)
    ]
    result_df = queries.significant_coefficients_clustered(spark, sample_dir)
    assert_rows(
        result_df.drop("coef_rank"), [term for term in terms if term[1] < 0.05], 1e-7
    )
