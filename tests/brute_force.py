"""Brute-force NumPy reference implementations of the distributed operators."""

import math

import numpy as np
import pandas as pd

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(500)


def great_circle_km(a, b):
    """Return distances between (latitude, longitude) pairs on the last axis, via vector angles."""
    u, v = _to_unit_vectors(a), _to_unit_vectors(b)
    return 6371 * np.arctan2(
        np.linalg.norm(np.cross(u, v), axis=-1), (u * v).sum(axis=-1)
    )


def grid_search_min_mean_distance(points):
    """Return the minimum mean distance to the points found by a coarse-to-fine grid search."""
    points = np.asarray(points)

    def compute_mean_distances(candidates):
        return great_circle_km(candidates[:, None], points[None]).mean(axis=1)

    def build_grid(*axes):
        return np.stack(np.meshgrid(*axes), axis=-1).reshape(-1, 2)

    candidates = np.vstack(
        [points[:300], build_grid(np.arange(-80, 81, 20), np.arange(-180, 180, 20))]
    )
    best = candidates[compute_mean_distances(candidates).argmin()]
    for step in 8 * 0.5 ** np.arange(22):
        candidates = best + step * build_grid(np.arange(-2, 3), np.arange(-2, 3))
        best = candidates[compute_mean_distances(candidates).argmin()]
    return compute_mean_distances(best[None])[0]


def density_curve(values):
    """Return 200 grid points and the Gaussian kernel density estimate at each."""
    values = np.asarray(values, dtype=float)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2)
    return x, kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def least_squares(features, outcome):
    """Return OLS coefficients and two-sided t-test p-values, with the intercept last."""
    design = _add_intercept(features)
    outcome = np.asarray(outcome, dtype=float)
    coefs = np.linalg.lstsq(design, outcome)[0]
    dof = len(design) - len(coefs)
    variance = ((outcome - design @ coefs) ** 2).sum() / dof
    std_errors = np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design)))
    return coefs, [_student_t_p_value(t, dof) for t in coefs / std_errors]


def logistic(features, outcome):
    """Return logit coefficients and two-sided Wald test p-values, with the intercept last."""
    design = _add_intercept(features)
    outcome = np.asarray(outcome, dtype=float)
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coefs))
        fisher_info = (design.T * p * (1 - p)) @ design
        coefs += np.linalg.solve(fisher_info, design.T @ (outcome - p))
    std_errors = np.sqrt(np.diag(np.linalg.inv(fisher_info)))
    return coefs, [math.erfc(abs(z) / math.sqrt(2)) for z in coefs / std_errors]


def roc_auc(scores, is_positive):
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, dtype=bool)
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def _add_intercept(features):
    features = np.asarray(features, dtype=float)
    return np.column_stack([features, np.ones(len(features))])


def _student_t_p_value(t, dof):
    """Return the two-sided p-value of a t statistic by numerical integration.

    With t = sqrt(dof) * tan(angle), the density is proportional to a power of the cosine.
    """

    def integrate_tail(start):
        half_width = (math.pi / 2 - start) / 2
        return (
            half_width
            * _WEIGHTS
            @ np.cos(start + half_width * (_NODES + 1)) ** (dof - 1)
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)


def _to_unit_vectors(coordinates):
    lat, lng = np.moveaxis(np.radians(np.asarray(coordinates, dtype=float)), -1, 0)
    return np.stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1
    )


def _restart_blas_threads() -> None:
    """Restart the BLAS threads, which are stopped by the fork that launches Spark.

    OpenBLAS 0.3.30 hangs if a solve has to start them.
    """
    np.matmul(np.ones((512, 512)), np.ones((512, 512)))


def fit_with_clustered_errors(design, outcome, clusters, family: str = "binomial"):
    """Return coefficients and cluster-robust standard errors for a full design matrix."""
    _restart_blas_threads()
    design = np.asarray(design, float)
    outcome = np.asarray(outcome, float)
    coefs = np.zeros(design.shape[1])
    ridge = 1e-11 * np.eye(design.shape[1])
    for _ in range(60):
        linear_pred = design @ coefs
        mean = (
            np.exp(-np.logaddexp(0, -linear_pred))
            if family == "binomial"
            else linear_pred
        )
        weights = mean * (1 - mean) if family == "binomial" else 1.0
        fisher_info = design.T * weights @ design + ridge
        gradient = design.T @ (outcome - mean)
        step = np.linalg.solve(fisher_info, gradient)
        if step @ gradient < 1e-13:
            break
        coefs += step / max(1, np.abs(step).max() / 4)
    cluster_scores = (
        pd.DataFrame(design * (outcome - mean)[:, None])
        .groupby(np.asarray(clusters))
        .sum()
    )
    return coefs, np.linalg.norm(
        np.linalg.solve(fisher_info, cluster_scores.to_numpy().T), axis=1
    )
