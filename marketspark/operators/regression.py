"""Regression with significance tests, and simple linear regression per group."""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    lit,
    reflect,
    sqrt,
    struct,
    try_divide,
    when,
)

from marketspark.functions.values import (
    ColumnOrName,
    as_column,
    alias_columns,
    weighted_mean,
)
from marketspark.operators.joins import lookup_join
from marketspark.operators.linear_fit import (
    Fit,
    least_squares,
    logistic,
    sandwich_errors,
    fit_within_groups,
)
from marketspark.operators.ordered import scan
from marketspark.operators.statistics import drop_incomplete_rows
from marketspark.session import create_small_dataframe
from marketspark.sources.workspace import materialize, scratch_table

# Either column names, or a mapping from term names to their expressions.
Features = Sequence[str] | Mapping[str, ColumnOrName]

INTERCEPT = "Intercept"
_FAMILIES = {"gaussian": least_squares, "binomial": logistic}


class Term(NamedTuple):
    variable: str
    p_value: float
    coef: float


def significant_coefficients(
    df: DataFrame,
    label: str,
    features: Features,
    *,
    family: str = "gaussian",
    cluster: str | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Regress ``label`` on ``features`` and return the terms with a p-value below ``alpha``."""
    terms = fit_terms(df, label, features, family, cluster)
    return significant_terms(df.sparkSession, terms, alpha)


def fit_terms(
    df: DataFrame,
    label: str,
    features: Features,
    family: str = "gaussian",
    cluster: str | None = None,
) -> list[Term]:
    """Fit an unregularized regression with an intercept on complete rows and return all terms.

    The "gaussian" family is ordinary least squares with t-tests, and "binomial" is logistic
    regression with Wald tests. Raises ``UnfittableError`` if there is no unique solution.

    These tests assume independent rows, which does not hold for reviews of the same order. Pass a
    ``cluster`` column to use z-tests with cluster-robust ``sandwich_errors`` instead.
    """
    if family not in _FAMILIES:
        raise ValueError(f"unknown family {family!r}; choose from {tuple(_FAMILIES)}")
    exprs = [
        lit(1),
        *(features.values() if isinstance(features, Mapping) else features),
        label,
    ]
    numeric_cols = [
        as_column(expr).cast("double").alias(f"x{i}") for i, expr in enumerate(exprs)
    ]
    input_df = df.select(*numeric_cols, *alias_columns(cluster=cluster or lit(0)))
    complete_df = materialize(drop_incomplete_rows(input_df, "cluster"))
    design = complete_df.drop("cluster")
    if family == "binomial" and not design.filter(~design[-1].isin(0, 1)).isEmpty():
        raise ValueError(
            f"a binomial label must be 0 or 1, but {label} has other values"
        )
    fit = _FAMILIES[family](design)

    std_errors = (
        _clustered_errors(complete_df, fit, family) if cluster else fit.std_errors
    )
    test_stats = abs(fit.coefs / std_errors).tolist()
    if family == "gaussian" and not cluster:
        p_values = _t_test_p_values(
            df.sparkSession, test_stats, fit.n_rows - len(test_stats)
        )
    else:
        p_values = [math.erfc(z_stat / math.sqrt(2)) for z_stat in test_stats]
    return list(map(Term, [INTERCEPT, *features], p_values, fit.coefs.tolist()))


def significant_terms_with_factor(
    df: DataFrame, label: str, features: Sequence[str], factor: str, alpha: float = 0.05
) -> DataFrame:
    """Like ``significant_coefficients``, with fixed effects for the levels of ``factor``.

    The lowest level is the reference. Dummy variables are never built, so there may be any number
    of levels. Slopes are fitted on values demeaned within each level (Frisch-Waugh-Lovell), and
    each level's coefficient and standard error are derived from its row count and means.
    """
    names = [f"x{i}" for i in range(len(features) + 1)]
    numeric_cols = [col(column).cast("double") for column in (*features, label)]
    complete_df = materialize(
        df.select(factor, *numeric_cols).toDF("level", *names).dropna()
    )
    means = array(*map(avg, names))
    levels = scratch_table(
        complete_df.groupBy("level").agg(*alias_columns(n=count("*"), means=means))
    )
    n_levels, reference = levels.agg(
        count("*"), F.min(struct("level", "n", "means"))
    ).first()
    norm_exprs = [sqrt(F.sum(col(name) ** 2)) for name in names[:-1]]
    n_rows, *column_norms = complete_df.agg(count("*"), *norm_exprs).first()

    dof = n_rows - n_levels - len(features)
    demeaned = [col(name) - col("means")[index] for index, name in enumerate(names)]
    design = materialize(
        lookup_join(complete_df, levels, "level").select(*demeaned).toDF(*names)
    )
    slopes, cov_root, residual_std = fit_within_groups(design, column_norms, dof)

    # The reference level gives the intercept; the other levels' coefficients are relative to it.
    is_reference = col("level") == reference.level
    contrast = (~is_reference).cast("double")
    *x_diffs, y_diff = (
        col("means")[i] - contrast * mean for i, mean in enumerate(reference.means)
    )
    variance = residual_std**2 * (1 / col("n") + contrast / reference.n)
    level_terms = levels.select(
        when(is_reference, INTERCEPT).otherwise(concat(lit(f"{factor}="), "level")),
        y_diff - _dot_product(x_diffs, slopes),
        sqrt(
            variance + sum(_dot_product(x_diffs, column) ** 2 for column in cov_root.T)
        ),
    )
    slope_terms = zip(
        features, slopes.tolist(), np.linalg.norm(cov_root, axis=1).tolist()
    )
    schema = "variable string, coef double, error double"
    terms = create_small_dataframe(df.sparkSession, schema, slope_terms).union(
        level_terms
    )
    with_p_values = terms.withColumn("p_value", _t_test_p_value_column(dof))
    significant = scratch_table(
        with_p_values.filter(col("p_value") < alpha).withColumn("fall", -col("coef"))
    )
    ranked = scan(significant, [], ["fall", "variable"], running={"coef_rank": lit(1)})
    return ranked.select("variable", "p_value", "coef", col("coef_rank").cast("int"))


def extract_model_terms(
    model: GeneralizedLinearRegressionModel, features: Iterable[str]
) -> list[Term]:
    """Return the terms of a freshly fitted Spark ML model of any family."""
    coefs = [*model.coefficients.toArray().tolist(), model.intercept]
    return list(map(Term, [*features, INTERCEPT], model.summary.pValues, coefs))


def significant_terms(
    spark: SparkSession, terms: Iterable[Term], alpha: float = 0.05
) -> DataFrame:
    """Return the terms with a p-value below ``alpha``, ranked by descending coefficient."""
    significant = sorted(
        (t for t in terms if t.p_value < alpha), key=lambda t: (-t.coef, t.variable)
    )
    ranked = [(*term, rank) for rank, term in enumerate(significant, start=1)]
    return create_small_dataframe(
        spark, "variable string, p_value double, coef double, coef_rank int", ranked
    )


def fit_lines_by_group(
    df: DataFrame, group_col: str, x: str, y: str, weight_col: str
) -> DataFrame:
    """Fit a least squares line of ``y`` on ``x`` for each group in which ``x`` varies.

    ``weight_col`` holds frequency weights. Values are mean-centred before summing, for numerical
    stability when ``x`` varies very little. A constant ``y`` has slope 0 and a null ``r_squared``.
    """
    complete_df = materialize(
        df.select(group_col, *alias_columns(x=x, y=y, copies=weight_col)).dropna()
    )
    group_means = (
        complete_df.groupBy(group_col)
        .agg(
            weighted_mean("x", "copies").alias("mean_x"),
            weighted_mean("y", "copies").alias("mean_y"),
            (F.min("x") < F.max("x")).alias("x_varies"),
            (F.min("y") < F.max("y")).alias("y_varies"),
        )
        .filter("x_varies")
    )
    dx = col("x") - col("mean_x")
    dy = when(col("y_varies"), col("y") - col("mean_y")).otherwise(0.0)
    n = F.sum("copies")
    sxx, sxy, syy = (
        F.sum(col("copies") * a * b) for a, b in ((dx, dx), (dx, dy), (dy, dy))
    )
    slope = try_divide(sxy, sxx)
    residual_ss = greatest(syy - slope * sxy, lit(0.0))
    return (
        lookup_join(complete_df, group_means, group_col)
        .groupBy(group_col)
        .agg(
            n.alias("n"),
            slope.alias("slope"),
            (F.max("mean_y") - slope * F.max("mean_x")).alias("intercept"),
            sqrt(try_divide(residual_ss, (n - 2) * sxx)).alias("slope_std_error"),
            (1 - try_divide(residual_ss, syy)).alias("r_squared"),
        )
    )


def _dot_product(values: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(
        (value * weight for value, weight in zip(values, weights.tolist())), lit(0.0)
    )


def _clustered_errors(df: DataFrame, fit: Fit, family: str) -> np.ndarray:
    *features, label, _ = map(col, df.columns)
    linear_pred = _dot_product(features, fit.coefs)
    residual = label - (
        1 / (1 + exp(-linear_pred)) if family == "binomial" else linear_pred
    )
    scores = [col("residual") * feature for feature in features]
    with_residuals = df.withColumn("residual", residual)
    return sandwich_errors(with_residuals, scores, "cluster", fit.root, fit.root.T)


def _t_test_p_values(
    spark: SparkSession, t_stats: Sequence[float], dof: int
) -> list[float]:
    """Compute two-sided t-test p-values using the Commons Math library bundled with Spark."""
    t_dist = spark._jvm.org.apache.commons.math3.distribution.TDistribution(float(dof))
    return [2 * t_dist.cumulativeProbability(-t_stat) for t_stat in t_stats]


def _t_test_p_value_column(dof: int) -> Column:
    """Compute two-sided t-test p-values from ``coef`` and ``error`` via the incomplete beta function."""
    scaled_variance = col("error") ** 2 * dof
    x = coalesce(
        try_divide(scaled_variance, scaled_variance + col("coef") ** 2), lit(1.0)
    )
    beta_method = lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")
    return reflect(*beta_method, x, lit(dof / 2), lit(0.5)).cast("double")
