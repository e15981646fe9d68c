"""Linear and logistic regression by tall-skinny QR factorisation (TSQR; Demmel et al., 2012).

Each task reduces its rows to a small triangular factor with the same Gram matrix, and the factors
are then merged the same way. Spark ML solves the normal equations instead, which squares the
condition number: when one order makes up a third of the rows, only three significant digits remain.

``design`` is a materialized table of doubles: an intercept column of ones, the features, and then
the outcome.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

Transform = Callable[[np.ndarray], np.ndarray]

# A column is collinear if the preceding columns explain all but this fraction of its norm.
_COLLINEARITY_TOLERANCE = 1e-10
# A logistic fit has converged when a step's RMS change in log odds is below this.
_CONVERGENCE_TOLERANCE = 1e-8
# Convergence takes about seven iterations if an optimum exists. Otherwise the log odds diverge.
_MAX_ITERATIONS = 40
_MIN_WEIGHT = 1e-12
# Maximum number of triangular factors collected to the driver. Beyond this, Spark merges them first.
_MAX_COLLECTED_FACTORS = 128


class UnfittableError(ValueError):
    """Raised when the data does not determine a unique best-fitting model."""


class Fit(NamedTuple):
    """A fitted model. ``root @ root.T`` is the inverse of the features' weighted Gram matrix."""

    coefs: np.ndarray
    root: np.ndarray
    noise: float
    n_rows: int

    @property
    def std_errors(self) -> np.ndarray:
        return self.noise * np.linalg.norm(self.root, axis=1)


def least_squares(design: DataFrame) -> Fit:
    """Fit ordinary least squares with classical standard errors in a single pass."""
    factor = triangular_factor(design)
    feature_factor, n_rows = _validate_feature_factor(factor)
    residual_std = abs(factor[-1, -1]) / math.sqrt(n_rows - len(feature_factor))
    return Fit(
        np.linalg.solve(feature_factor, factor[:-1, -1]),
        np.linalg.inv(feature_factor),
        residual_std,
        n_rows,
    )


def fit_within_groups(
    demeaned: DataFrame, feature_norms: Sequence[float], degrees_of_freedom: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit least squares to features and an outcome that have been demeaned by group.

    ``feature_norms`` are the norms before demeaning. Returns the slopes, a matrix whose product
    with its transpose is their covariance, and the residual standard deviation.
    """
    if degrees_of_freedom < 1:
        raise UnfittableError("there are no more rows than terms")
    factor = triangular_factor(demeaned)
    _check_finite(factor)
    feature_factor = factor[:-1, :-1]
    residual_std = abs(factor[-1, -1]) / math.sqrt(degrees_of_freedom)
    _check_full_rank(feature_factor, np.asarray(feature_norms))
    return (
        np.linalg.solve(feature_factor, factor[:-1, -1]),
        residual_std * np.linalg.inv(feature_factor),
        float(residual_std),
    )


def logistic(design: DataFrame) -> Fit:
    """Fit logistic regression by Newton's method with step halving, using one pass per iteration."""
    feature_factor, n_rows = _validate_feature_factor(triangular_factor(design))
    n_terms = len(feature_factor)
    coefs = np.zeros(n_terms)
    step = np.zeros(n_terms)
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        factor = triangular_factor(
            design, _newton_step_transform(coefs + step), width=n_terms + 2
        )
        loss = np.sum(factor[:, -1] ** 2)
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        coefs = coefs + step
        best_loss = loss
        weighted_factor = factor[:n_terms, :n_terms]
        step = np.linalg.solve(weighted_factor, factor[:n_terms, n_terms])
        if (
            np.linalg.norm(feature_factor @ step) / math.sqrt(n_rows)
            < _CONVERGENCE_TOLERANCE
        ):
            return Fit(coefs + step, np.linalg.inv(weighted_factor), 1.0, n_rows)
    raise UnfittableError(
        "the likelihood has no maximum: the features separate the outcomes"
    )


def sandwich_errors(
    df: DataFrame,
    scores: Sequence[Column],
    cluster: str | None,
    *bread_factors: np.ndarray,
) -> np.ndarray:
    """Compute cluster-robust standard errors (Liang and Zeger, 1986).

    ``scores`` are per-row log-likelihood gradients, which the ``bread_factors`` matrices map to
    influence on the coefficients. Scores are summed per cluster before the shuffle, so clusters
    can be of any size.
    """
    if cluster:
        score_sums = df.groupBy(cluster).agg(*map(F.sum, scores)).drop(cluster)
    else:
        score_sums = df.select(*scores)
    factor = triangular_factor(score_sums.toDF(*(f"s{i}" for i in range(len(scores)))))
    return np.linalg.norm(reduce(np.matmul, bread_factors, factor), axis=0)


def triangular_factor(
    df: DataFrame, transform: Transform = np.asarray, width: int | None = None
) -> np.ndarray:
    """Return the square R of the QR factorisation, after a ``transform`` to ``width`` columns."""
    width = width or len(df.columns)
    factors = _factorise_partitions(
        df, lambda batch: transform(np.column_stack(batch.columns)), width
    )
    if df.rdd.getNumPartitions() > _MAX_COLLECTED_FACTORS:
        repartitioned = factors.repartition(
            _MAX_COLLECTED_FACTORS, spark_partition_id()
        )
        factors = _factorise_partitions(
            repartitioned,
            lambda batch: batch[0].flatten().to_numpy().reshape(-1, width),
            width,
        )
    blocks = [np.reshape(row.factor, (-1, width)) for row in factors.collect()]
    return np.linalg.qr(np.vstack([*blocks, np.zeros((width, width))]), mode="r")


def _factorise_partitions(
    df: DataFrame, to_matrix: Callable[[pa.RecordBatch], np.ndarray], width: int
) -> DataFrame:
    """Return one row per partition, containing that partition's triangular factor."""

    def factorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            factor = np.linalg.qr(np.vstack([factor, to_matrix(batch)]), mode="r")
        yield pa.record_batch({"factor": [factor.ravel()]})

    return df.mapInArrow(factorise, "factor array<double>")


def _newton_step_transform(coefs: np.ndarray) -> Transform:
    """Build a transform to the weighted least squares problem whose solution is the Newton step.

    An extra final column holds the square root of each row's loss.
    """

    def transform(block: np.ndarray) -> np.ndarray:
        features, outcome = block[:, :-1], block[:, -1]
        log_odds = features @ coefs
        loss_pos = np.logaddexp(0, -log_odds)
        loss_neg = np.logaddexp(0, log_odds)
        prob_pos = np.exp(-loss_pos)
        prob_neg = np.exp(-loss_neg)
        sqrt_weight = np.sqrt(np.maximum(prob_pos * prob_neg, _MIN_WEIGHT))
        residual = outcome * prob_neg - (1 - outcome) * prob_pos
        loss = outcome * loss_pos + (1 - outcome) * loss_neg
        return np.column_stack(
            [features * sqrt_weight[:, None], residual / sqrt_weight, np.sqrt(loss)]
        )

    return transform


def _validate_feature_factor(factor: np.ndarray) -> tuple[np.ndarray, int]:
    """Validate R and return its feature block and the row count implied by the intercept column."""
    _check_finite(factor)
    feature_factor = factor[:-1, :-1]
    n_rows = round(factor[0, 0] ** 2)
    if n_rows <= len(feature_factor):
        raise UnfittableError(
            f"{n_rows} rows are too few for {len(feature_factor)} terms"
        )
    _check_full_rank(feature_factor, np.linalg.norm(feature_factor, axis=0))
    return feature_factor, n_rows


def _check_finite(factor: np.ndarray) -> None:
    if not np.isfinite(factor).all():
        raise UnfittableError("some values are infinite")


def _check_full_rank(feature_factor: np.ndarray, feature_norms: np.ndarray) -> None:
    if (
        np.abs(np.diag(feature_factor)) <= _COLLINEARITY_TOLERANCE * feature_norms
    ).any():
        raise UnfittableError("a feature is constant or a linear combination of others")
