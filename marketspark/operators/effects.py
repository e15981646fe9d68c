"""Decompose an outcome into the additive effects of two crossed, high-cardinality factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketspark.functions.values import alias_columns, ratio_of_sums
from marketspark.operators.joins import lookup_join
from marketspark.operators.linear_fit import UnfittableError
from marketspark.sources.workspace import ScratchTables, scratch_table

# Over-relaxation saves about a third of the iterations. Any factor below 2 converges.
_RELAXATION_FACTOR = 1.3
# Maximum number of consecutive iterations without improving on the lowest error so far.
_PATIENCE = 8


def fit_additive_effects(
    cells: DataFrame,
    first_factor: str,
    second_factor: str,
    *,
    penalty: float,
    tolerance: float,
) -> tuple[DataFrame, DataFrame]:
    """Fit ``outcome = overall mean + first effect + second effect`` with a ridge penalty.

    ``cells`` has one row per combination of the two factors, with the observation count ``n`` and
    the sum of outcomes ``outcome_sum``. The result is one DataFrame per factor, with ``n``, the
    unadjusted ``mean`` and the ``effect`` of each level.

    The factors are refitted alternately (backfitting), each with a join and an aggregation over the
    cells, until every effect is within ``tolerance`` of its optimum given the other factor. Raises
    ``UnfittableError`` if convergence stalls, for example because of infinite outcomes.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    cells = scratch_table(cells)
    overall_mean = cells.agg(ratio_of_sums("outcome_sum", "n")).first()[0] or 0.0

    def fit_factor(factor: str, other_effects: DataFrame | None) -> DataFrame:
        df, offset = cells, lit(overall_mean)
        if other_effects is not None:
            other_factor = other_effects.columns[0]
            df = lookup_join(
                cells, other_effects.select(other_factor, "effect"), other_factor
            )
            offset += col("effect")
        effect = F.sum(col("outcome_sum") - col("n") * offset) / (F.sum("n") + penalty)
        aggregates = alias_columns(
            n=F.sum("n"), mean=ratio_of_sums("outcome_sum", "n"), effect=effect
        )
        return df.groupBy(factor).agg(*aggregates)

    first_effects = fit_factor(first_factor, None)
    state = None
    error_history = []
    step = col("target") - col("effect")
    with ScratchTables() as scratch:
        while len(error_history) <= _PATIENCE or min(error_history[-_PATIENCE:]) < min(
            error_history[:-_PATIENCE]
        ):
            second_effects = fit_factor(second_factor, first_effects)
            targets = fit_factor(first_factor, second_effects).select(
                first_factor, col("effect").alias("target")
            )
            state = scratch.table(
                first_effects.join(targets, first_factor), replacing=state
            )
            error_history.append(state.agg(F.max(F.abs(step))).first()[0] or 0.0)
            if error_history[-1] <= tolerance:
                first_effects = scratch_table(state.drop("target"))
                return first_effects, fit_factor(second_factor, first_effects)
            first_effects = state.withColumn(
                "effect", col("effect") + _RELAXATION_FACTOR * step
            ).drop("target")
    raise UnfittableError(
        f"the effects stopped converging, {error_history[-1]:.3g} from their best values"
    )
