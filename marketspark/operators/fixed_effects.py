"""Linear and logistic regression with multiple high-cardinality fixed effects.

Uses iteratively reweighted least squares (IRLS). Each iteration absorbs the factors from the
features and the working response, leaving a small system for the coefficients (Frisch-Waugh-Lovell).
The fixed effects are only stored as part of each row's prediction. Absorption is approximate and
warm-starts from the previous iteration, so the projections converge along with the fit. Features
are also orthonormalised to keep the Gram matrix accurate when one very large order dominates.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, expr, lit

from marketspark.functions.values import alias_columns, total
from marketspark.operators.absorption import Block, Panel
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.operators.linear_fit import UnfittableError, sandwich_errors
from marketspark.operators.statistics import drop_incomplete_rows
from marketspark.session import create_small_dataframe
from marketspark.sources.workspace import ScratchTables

# Convergence tolerances: the fraction of a column's sum of squares that a step may explain, and
# the maximum change in a coefficient relative to its magnitude or its standard error.
_SETTLED_SHARE, _SETTLED_COEFS = 1e-13, 1e-6
_MAX_ITERATIONS = 100
# Small steps correct overshooting; large steps speed up the fit when fixed effects diverge.
_STEP_SIZES = (1, 1.5, 2, 4, 0.5, 0.2, 0.02, 1e-3, 1e-5)
# A feature is collinear if the others and the factors explain all but this fraction of its norm.
_COLLINEARITY_TOLERANCE = 1e-9
# A row with outcome variance below this is perfectly predicted and carries no information.
_SEPARATION_TOLERANCE = 1e-9
_TERMS_SCHEMA = """
    variable string, p_value double, coef double, std_error double, coef_rank int, n_rows long
"""


class _Family(NamedTuple):
    """A GLM family, defined by its loss function and the loss's first two derivatives."""

    loss: Callable[[np.ndarray, np.ndarray], np.ndarray]
    residual: Callable[[np.ndarray, np.ndarray], np.ndarray]
    variance: Callable[[np.ndarray], np.ndarray]


_FAMILIES = {
    "gaussian": _Family(
        lambda y, fitted: (y - fitted) ** 2 / 2, np.subtract, np.ones_like
    ),
    "binomial": _Family(
        lambda y, fitted: np.maximum((1 - 2 * y) * fitted, 0)
        + np.log1p(np.exp(-abs(fitted))),
        lambda y, fitted: (2 * y - 1)
        / (1 + np.exp(np.minimum((2 * y - 1) * fitted, 700))),
        lambda fitted: np.maximum(1 / (2 + 2 * np.cosh(fitted.clip(-700, 700))), 1e-14),
    ),
}


class FixedEffectsFit(NamedTuple):
    features: Sequence[str]
    coefs: list[float]
    std_errors: list[float]
    n_rows: int


def significant_terms_with_fixed_effects(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    factors: Sequence[str],
    *,
    alpha: float = 0.05,
    **options: str,
) -> DataFrame:
    """Run ``fit_fixed_effects`` and return the terms with a two-sided z-test p-value below ``alpha``.

    Terms are ranked by descending coefficient. ``n_rows`` is the number of rows used in the fit.
    """
    *fit, n_rows = fit_fixed_effects(rows, label, features, factors, **options)
    terms = [
        (
            name,
            math.erfc(abs(coef) / std_error / math.sqrt(2)) if std_error else 0.0,
            coef,
            std_error,
        )
        for name, coef, std_error in sorted(
            zip(*fit), key=lambda term: (-term[1], term[0])
        )
    ]
    significant = enumerate((term for term in terms if term[1] < alpha), start=1)
    return create_small_dataframe(
        rows.sparkSession,
        _TERMS_SCHEMA,
        [(*term, rank, n_rows) for rank, term in significant],
    )


def fit_fixed_effects(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    factors: Sequence[str],
    *,
    family: str = "binomial",
    cluster: str | None = None,
    copies: str | None = None,
) -> FixedEffectsFit:
    """Fit the complete rows by maximum likelihood, using ``copies`` as frequency weights.

    Standard errors use the sandwich estimator with no small-sample correction. They allow arbitrary
    dependence within a ``cluster``; without one, rows are treated as independent. A "binomial" fit
    iteratively drops factor levels with a constant label, since they carry no information. If other
    fixed effects diverge, the limiting estimates are returned. Raises ``UnfittableError`` if a
    feature has no unique, finite coefficient.
    """
    if family not in _FAMILIES or not features or not factors:
        raise ValueError(
            f"name a feature, a factor and one of the families {tuple(_FAMILIES)}"
        )
    feature_cols, factor_cols = (
        [f"{prefix}{i}" for i in range(len(cols))]
        for prefix, cols in zip("xf", (features, factors))
    )
    numeric_cols = {"outcome": label, "copies": copies} | dict(
        zip(feature_cols, features)
    )
    design = rows.select(
        *[
            (col(c) if c else lit(1)).cast("double").alias(name)
            for name, c in numeric_cols.items()
        ],
        *[
            concat(lit(f"{f}="), col(c).cast("string")).alias(f)
            for f, c in zip(factor_cols, factors)
        ],
        *alias_columns(cluster=cluster or lit(0)),
    )
    with ScratchTables() as scratch:
        table = scratch.table(
            drop_incomplete_rows(design, *factor_cols, "cluster").filter("copies > 0")
        )
        if family == "binomial":
            if not table.filter("outcome NOT IN (0, 1)").isEmpty():
                raise ValueError(
                    f"a binomial label must be 0 or 1, but {label} has other values"
                )
            table = _drop_constant_outcome_levels(table, factor_cols, scratch)
        with Panel(table, factor_cols) as panel:
            solver = _Solver(table, panel, feature_cols, _FAMILIES[family])
            if not any(solver.step() for _ in range(_MAX_ITERATIONS)):
                raise UnfittableError(
                    f"the fit has not settled after {_MAX_ITERATIONS} steps"
                )
            std_errors = solver.std_errors(clustered=bool(cluster))
    return FixedEffectsFit(
        features, solver.coefs.tolist(), std_errors.tolist(), round(solver.n_rows)
    )


def _drop_constant_outcome_levels(
    rows: DataFrame, factors: list[str], scratch: ScratchTables
) -> DataFrame:
    """Iteratively drop factor levels whose outcome is constant.

    The loop uses only the factor and outcome columns, so full rows are materialized just once.
    """

    def exclude_levels(table: DataFrame, levels: DataFrame) -> DataFrame:
        for factor in factors:
            table = lookup_join(table, levels.toDF(factor), factor, "left_anti")
        return table

    remaining = rows.select(*factors, "outcome")
    dropped = []
    while True:
        by_level = remaining.withColumn("level", explode(array(*factors))).groupBy(
            "level"
        )
        outcome_ranges = by_level.agg(
            (F.max("outcome") - F.min("outcome")).alias("span")
        )
        constant_levels = scratch.table(
            outcome_ranges.filter("span = 0").select("level")
        )
        if constant_levels.isEmpty():
            return (
                scratch.table(
                    exclude_levels(rows, union_by_name(dropped)), replacing=rows
                )
                if dropped
                else rows
            )
        remaining = scratch.table(
            exclude_levels(remaining, constant_levels),
            replacing=remaining if dropped else None,
        )
        dropped.append(constant_levels)


class _Solver:
    """IRLS solver state for a ``panel`` built from the rows of ``table``.

    The panel's columns are the absorbed features times ``_basis``, followed by the working response.
    Closures passed to the panel must not reference this module, which executors may not have.
    """

    def __init__(
        self, table: DataFrame, panel: Panel, feature_cols: list[str], family: _Family
    ):
        self._xs = feature_cols
        self._panel = panel
        self._family = family
        self._scores = table.select("cluster", *feature_cols).schema.toNullable()
        sums_of_squares = [
            total(expr(f"copies * {x} * {x}")) for x in ("1", "outcome", *feature_cols)
        ]
        self.n_rows, self._scale, *sums_of_squares = table.agg(*sums_of_squares).first()
        self._lengths = np.sqrt(sums_of_squares)
        if not self.n_rows:
            raise UnfittableError("no row is left to fit")
        if not np.isfinite([self._scale, *sums_of_squares]).all():
            raise UnfittableError("some values are infinite")
        self.coefs = np.zeros(len(feature_cols))
        self._damping = 0.0
        self._basis = np.diag(1 / np.where(self._lengths, self._lengths, 1))

        def stack_features(block: Block) -> Block:
            zeros = np.zeros_like(block["outcome"])
            non_features = {
                name: values
                for name, values in block.items()
                if name not in feature_cols
            }
            return non_features | {
                "columns": np.vstack([*map(block.get, feature_cols), zeros]),
                "fitted": zeros,
            }

        panel.update(stack_features)
        self._advance(self._basis, np.zeros(len(feature_cols) + 1))

    def step(self) -> bool:
        """Take one Newton step and return whether the fit has converged."""
        imbalance, gram, rhs = self._absorb()
        basis_change = _orthonormalising_matrix(gram)
        self._basis = self._basis @ basis_change
        std_errors = np.linalg.norm(self._basis, axis=1)
        if not (std_errors * self._lengths < 1 / _COLLINEARITY_TOLERANCE).all():
            raise UnfittableError("a feature follows from the others and the factors")

        newton_step = basis_change.T @ rhs
        direction = np.append(basis_change @ newton_step, -1)
        step_size, gain = self._best_length(direction)
        self.coefs += step_size * self._basis @ newton_step
        self._advance(basis_change, step_size * direction)

        relative_gain = (gain + imbalance[-1]) / (self._scale or 1)
        self._damping = min(relative_gain, 0.1)
        coefs_converged = abs(self._basis @ newton_step) <= _SETTLED_COEFS * np.maximum(
            abs(self.coefs), std_errors
        )
        is_absorbed = imbalance[:-1] @ (basis_change**2).sum(
            axis=1
        ) <= _SETTLED_SHARE * len(newton_step)
        return bool(
            relative_gain <= _SETTLED_SHARE and coefs_converged.all() and is_absorbed
        )

    def std_errors(self, clustered: bool) -> np.ndarray:
        _, residual, variance = self._family

        def compute_gram(block: Block) -> np.ndarray:
            features = block["columns"][:-1]
            variances = variance(block["fitted"])
            return (
                features
                * (block["copies"] * variances * (variances > _SEPARATION_TOLERANCE))
            ) @ features.T

        def compute_scores(block: Block) -> list:
            weights = block["copies"] if clustered else np.sqrt(block["copies"])
            weighted_residuals = weights * residual(block["outcome"], block["fitted"])
            return [block["cluster"], *(block["columns"][:-1] * weighted_residuals)]

        gram = self._panel.total(compute_gram)
        if np.linalg.eigvalsh(gram).min() < 0.5:
            raise UnfittableError(
                "the likelihood has no maximum: features separate the outcomes"
            )
        scores_df = self._panel.frame(compute_scores, self._scores)
        cluster = "cluster" if clustered else None
        score_cols = [col(x) for x in self._xs]
        return sandwich_errors(
            scores_df, score_cols, cluster, np.linalg.inv(gram), self._basis.T
        )

    def _advance(self, basis_change: np.ndarray, step: np.ndarray) -> None:
        """Add ``step @ columns`` to the predictions and apply ``basis_change`` to the features."""

        def apply_step(block: Block) -> Block:
            columns = block["columns"]
            fitted = block["fitted"]
            transformed = np.vstack(
                [basis_change.T @ columns[:-1], np.zeros_like(fitted)]
            )
            return block | {"columns": transformed, "fitted": fitted + step @ columns}

        self._panel.update(apply_step)

    def _absorb(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reweight the rows, absorb the factors, and return the imbalance and normal equations.

        Far from convergence, poorly predicted rows are upweighted to damp the step.
        """
        (_, residual, variance), damping = self._family, self._damping

        def reweight(block: Block) -> Block:
            residuals = residual(block["outcome"], block["fitted"])
            weights = np.maximum(
                variance(block["fitted"]), damping * np.minimum(abs(residuals), 1)
            )
            return block | {
                "weight": block["copies"] * weights,
                "score": block["copies"] * residuals,
            }

        def build_normal_equations(block: Block) -> np.ndarray:
            features = block["columns"][:-1]
            y = block["columns"][-1]
            weights = block["weight"]
            return np.vstack(
                [
                    (features * weights) @ features.T,
                    features @ (weights * y + block["score"]),
                ]
            )

        self._panel.update(reweight)
        tolerances = _SETTLED_SHARE / 2 * np.append(np.ones(len(self._xs)), self._scale)
        imbalance = self._panel.absorb(tolerances)
        totals = self._panel.total(build_normal_equations)
        return imbalance, totals[:-1], totals[-1]

    def _best_length(self, direction: np.ndarray) -> tuple[float, float]:
        """Run a line search and return the best step size and the full step's sum of squares."""
        loss = self._family.loss

        def evaluate_step_sizes(block: Block) -> np.ndarray:
            y = block["outcome"]
            fitted = block["fitted"]
            delta = direction @ block["columns"]
            current_loss = loss(y, fitted)
            loss_deltas = [
                block["copies"] @ (loss(y, fitted + size * delta) - current_loss)
                for size in _STEP_SIZES
            ]
            return np.array([block["weight"] @ delta**2, *loss_deltas])

        gain, *loss_deltas = self._panel.total(evaluate_step_sizes)
        return (
            _STEP_SIZES[
                np.argmin(loss_deltas) if gain > _SETTLED_SHARE * self._scale else 0
            ],
            gain,
        )


def _orthonormalising_matrix(gram: np.ndarray) -> np.ndarray:
    """Return a matrix that approximately orthonormalises columns with the given Gram matrix."""
    if not gram.diagonal().all():
        raise UnfittableError("a feature follows from the others and the factors")
    return np.linalg.inv(np.linalg.cholesky(gram + np.diag(1e-12 * gram.diagonal())).T)
