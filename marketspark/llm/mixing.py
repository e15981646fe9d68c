"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among the sampling rates that give every source its target word count, those closest in relative
entropy to sampling each document once are ``min(max_copies, exp(tilt * size))``, with one tilt per
source. The tilts minimise the convex dual, whose Hessian is diagonal because sources are disjoint,
so each Newton step is a single aggregation. The rates are then rounded to integer copy counts.

Only built-in Spark functions are used. Sources are never collected to the driver, so there may be
any number of them, and no step needs all documents of a source in one task.
"""

from collections.abc import Sequence
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketspark.functions.values import alias_columns
from marketspark.llm.frames import join_as_struct, get_unused_column_name, text_bytes
from marketspark.llm.units import WORD_PATTERN
from marketspark.operators.joins import null_safe_join
from marketspark.operators.ordered import scan
from marketspark.sources.workspace import ScratchTables, scratch_table

_TOLERANCE = 1e-6
_MAX_STEPS = 200


def compute_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target``, ``rate`` and ``copies``.

    ``weights`` has one ``weight`` per ``source``; sources without a weight are not sampled. A
    budget of ``share`` times the total word count is allocated by weight. Each target is capped at
    ``max_copies`` times its source size, and the excess is redistributed. A source's copies are
    within half a document of its target, and depend only on the rows and the ``seed``.

    Null is treated as a regular source. A text without words has size 0 and no copies. Null ids are
    allowed. Duplicate rows all count and get the same copies, so they are rounded as one document.
    """
    if max_copies < 1 or share < 0:
        raise ValueError("max_copies must be at least 1 and share must not be negative")
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_bytes()), 12)
    draw = (hash_bits + 0.5) / 2.0**52
    source = col("source").cast("string")

    with ScratchTables() as scratch:
        doc_sizes = scratch.table(
            docs.select(*alias_columns(source=source, size=size, draw=draw))
        )
        histogram = scratch.table(
            doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        targets = _allocate_source_targets(
            histogram, weights.select(source, "weight"), share, max_copies
        )
        tilts = _solve_tilts(histogram, targets, max_copies, scratch)
        sources = scratch_table(_with_cutoffs(doc_sizes, tilts, max_copies))

    params_column = get_unused_column_name(docs)
    params, rate = col(params_column), col("rate")
    extra_copy = when(_sampling_priority(rate, draw) <= params["cutoff"], 1).otherwise(
        0
    )
    return (
        join_as_struct(docs, sources, params_column, source=source)
        .withColumns(
            {
                "size": size,
                "source_size": params["source_size"],
                "target": params["target"],
            }
        )
        .withColumn("rate", _sampling_rate(params["tilt"], max_copies))
        .withColumn("copies", floor(rate).cast("int") + extra_copy)
        .drop(params_column)
    )


def resample(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Repeat each row by its ``copies`` from ``compute_mixture``, preserving the input schema."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    copies = explode(array_repeat(lit(True), col("copies")))
    return (
        compute_mixture(wrapped, weights, **options)
        .select("original", copies)
        .select("original.*")
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with null last."""
    sources = docs.select(
        col("source").cast("string"), isnull("source").alias("is_null")
    )
    ranked = scan(
        sources.distinct(), [], ["is_null", "source"], running={"place": lit(1)}
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _allocate_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate by water-filling: each source gets ``level`` words per unit weight, up to its cap.

    Sources saturate in order of capacity per unit weight. Assuming that a prefix of them is
    saturated gives a candidate level for the rest, and the true level is the highest candidate.
    """
    source_sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    weight = col("weight")
    capacity = col("source_size") * max_copies
    sources = null_safe_join(
        source_sizes, weights.filter(weight > 0), ["source"], "left"
    )
    cumulative = scan(
        sources.withColumn("full_at", capacity / weight),
        [],
        ["full_at", "source"],
        descending=True,
        running={"open_weight": weight, "open_ceiling": when(weight > 0, capacity)},
        totals={"all_words": "source_size", "all_ceilings": when(weight > 0, capacity)},
    )
    remaining_budget = col("all_words") * share - (
        col("all_ceilings") - col("open_ceiling")
    )
    level = (
        cumulative.agg(F.max(try_divide(remaining_budget, "open_weight"))).first()[0]
        or 0.0
    )
    target = least(capacity.cast("double"), zeroifnull(weight) * level)
    return cumulative.select("source", "source_size", target.alias("target"))


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    size = col("size")
    return when(size > 0, least(exp(tilt * size), lit(float(max_copies)))).otherwise(
        0.0
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int, scratch: ScratchTables
) -> DataFrame:
    """Solve for each source's ``tilt``: -inf for a zero target, and inf for a target at its cap."""
    target = col("target")
    source_size = col("source_size")
    boundary_tilt = when(target <= 0, -inf).when(
        target >= source_size * max_copies, inf
    )
    initial_state = alias_columns(
        tilt=coalesce(boundary_tilt, lit(0.0)),
        low=least(F.log(try_divide(target, source_size)), lit(0.0)),
        high=lit(log(max_copies)),
        solved=boundary_tilt.isNotNull(),
    )
    state = scratch.table(targets.select("*", *initial_state))
    for _ in range(_MAX_STEPS):
        unconverged = state.filter(~col("solved"))
        if unconverged.isEmpty():
            return state.select(*targets.columns, "tilt")
        updated = _newton_step(histogram, unconverged, max_copies)
        state = scratch.table(
            state.filter("solved").unionByName(updated), replacing=state
        )
    raise RuntimeError(f"the tilts did not converge in {_MAX_STEPS} steps")


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Take a Newton step, or bisect if out of bounds, as rate caps make the gradient non-smooth."""
    tilt, gradient = col("tilt"), col("gradient")
    expected_words = col("words") * _sampling_rate(tilt, max_copies)
    curvature = when(
        tilt * col("size") <= log(max_copies), expected_words * col("size")
    )
    moments = (
        null_safe_join(histogram, state, ["source"])
        .groupBy(*state.columns)
        .agg(
            *alias_columns(
                gradient=F.sum(expected_words) - col("target"), hessian=F.sum(curvature)
            )
        )
    )
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "hessian")
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    converged = F.abs(gradient) <= col("target") * _TOLERANCE
    updates = {
        "tilt": when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }
    return moments.withColumns(updates | {"solved": converged}).select(*state.columns)


def _sampling_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority (Rosén, 1997).

    Rounding up the rows with the lowest priorities selects each with probability approximately
    equal to the fractional part of its rate.
    """
    fraction = rate - floor(rate)
    return try_divide(draw * (1 - fraction), (1 - draw) * fraction)


def _with_cutoffs(doc_sizes: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Add the priority ``cutoff`` for rounding up that brings each source closest to its target."""
    rate = _sampling_rate(col("tilt"), max_copies)
    size = col("size")
    candidates = (
        null_safe_join(doc_sizes, tilts, ["source"])
        .groupBy(
            "source", "target", _sampling_priority(rate, col("draw")).alias("priority")
        )
        .agg(*alias_columns(certain=F.sum(floor(rate) * size), words=F.sum(size)))
    )
    extra_words = when(isnotnull("priority"), col("words"))
    candidates = scan(
        candidates,
        ["source"],
        ["priority"],
        running={"extra": extra_words},
        totals={"base": "certain"},
    )
    reduces_error = col("base") + col("extra") - col("words") / 2 <= col("target")
    cutoffs = (
        candidates.filter(reduces_error)
        .groupBy("source")
        .agg(F.max("priority").alias("cutoff"))
    )
    return null_safe_join(tilts, cutoffs, ["source"], "left")
