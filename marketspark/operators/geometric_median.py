"""Compute the position that minimises the mean great-circle distance to a group of points.

Iterating over the raw points would take hundreds of passes, and solving each group in one task
would not scale to very large groups. Spark therefore first aggregates each group's points into grid
cells that grow with distance from the group's estimated centre, giving at most about 20,000 cells
regardless of group size. Weiszfeld's algorithm then runs on the cells, vectorised over a batch of
groups.

The within-cell spread bounds the approximation error. If the cells around the optimum are too
coarse, backtracking towards the estimated centre may find a position provably within tolerance. The
rare group with no such position is re-aggregated around its best candidate. The grid is refined at
most twice, which caps a group at sixteen times as many cells, or about 13 MB.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log2,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
)

from marketspark.functions.sphere import (
    EARTH_RADIUS_KM,
    Position,
    vector_to_position,
    to_unit_vector,
)
from marketspark.functions.values import alias_columns
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.sources.workspace import scratch_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AXES = ("x", "y", "z")
_CENTRE_COLUMNS = ("middle_x", "middle_y", "middle_z")
_METRE_IN_RADIANS = 0.001 / EARTH_RADIUS_KM
# Cell size is at most this fraction of the distance from the centre, or one metre if that is larger.
_CELL_FRACTION, _FINEST_FRACTION = 1 / 8, 1 / 32
_MAX_PASSES = 24
# Candidate positions, as fractions of the distance from the cells' median to the grid centre.
_BACKTRACK_FRACTIONS = (0, 0.03, 0.1, 0.3, 0.6, 0.9, 0.999)
# Aggregation may add this fraction to the minimum mean distance, or two metres if that is larger.
_CELL_ERROR = 0.003
# The relative error of the mean distance is at most twice the remaining gradient norm.
_GRADIENT_TOLERANCE = 2e-4
# The worst case, two points of nearly equal weight, converges in a tenth of this.
_MAX_ITERATIONS = 250_000
# Rounding unit vectors to thirds divides the globe into regions of about 2,000 km.
_REGIONS_PER_RADIUS = 3


def geometric_medians(
    points: DataFrame, group_col: str, position: Position
) -> DataFrame:
    """Return each group's geometric median as ``centre_lat`` and ``centre_lng``.

    The mean distance is within 0.5% or five metres of the minimum. Raises ``ArithmeticError`` if
    that bound cannot be verified for a group.
    """
    vectors = points.select(
        group_col, *alias_columns(**dict(zip(_AXES, to_unit_vector(position))))
    )
    group_type = points.schema[group_col].dataType.simpleString()
    schema = f"{group_col} {group_type}, x double, y double, z double, is_close boolean"
    axis_medians = [percentile_approx(axis, 0.5, 100).alias(axis) for axis in _AXES]
    grid_centres = scratch_table(vectors.groupBy(group_col).agg(*axis_medians))
    cell_fraction, converged = _CELL_FRACTION, []
    for _ in range(_MAX_PASSES):
        cells = _aggregate_into_cells(vectors, grid_centres, cell_fraction)
        centres = scratch_table(cells.mapInArrow(_solve_batches, schema))
        converged.append(centres.filter("is_close"))
        grid_centres = centres.filter("NOT is_close").drop("is_close")
        if grid_centres.isEmpty():
            centre = vector_to_position(*_AXES)
            return union_by_name(converged).select(
                group_col, *alias_columns(centre_lat=centre.lat, centre_lng=centre.lng)
            )
        cell_fraction = max(cell_fraction / 2, _FINEST_FRACTION)
    raise ArithmeticError(
        f"{grid_centres.count()} centres did not settle in {_MAX_PASSES} passes"
    )


def _aggregate_into_cells(
    vectors: DataFrame, grid_centres: DataFrame, cell_fraction: float
) -> DataFrame:
    """Return each group's grid centre and an array of its cells (mean vector, weight and spread)."""
    group_col = grid_centres.columns[0]
    distance = sqrt(
        sum(
            (col(axis) - col(centre_col)) ** 2
            for axis, centre_col in zip(_AXES, _CENTRE_COLUMNS)
        )
    )
    cell_size = F.pow(
        2, floor(log2(greatest(distance * cell_fraction, lit(_METRE_IN_RADIANS))))
    )
    cell_keys = [floor(col(axis) / col("edge")).alias(f"cell_{axis}") for axis in _AXES]
    cell_stats = alias_columns(weight=count("*"), spread=sqrt(sum(map(var_pop, _AXES))))
    return (
        lookup_join(vectors, grid_centres.toDF(group_col, *_CENTRE_COLUMNS), group_col)
        .withColumn("edge", cell_size)
        .groupBy(group_col, *_CENTRE_COLUMNS, "edge", *cell_keys)
        .agg(
            struct(*[avg(axis).alias(axis) for axis in _AXES], *cell_stats).alias(
                "cell"
            )
        )
        .groupBy(group_col, *_CENTRE_COLUMNS)
        .agg(collect_list("cell").alias("cells"))
    )


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_fields = (
            column.to_numpy() for column in batch["cells"].flatten().flatten()
        )
        *axes, counts, spreads = cell_fields
        group_ids = batch["cells"].value_parent_indices().to_numpy()
        points, weights = (
            _normalise(np.array(axes)),
            counts / np.bincount(group_ids, counts)[group_ids],
        )
        medians = _solve_medians(points, weights, group_ids)
        min_costs = np.bincount(
            group_ids, weights * _angles(medians[:, group_ids], points)
        )
        cost_limits = min_costs + np.maximum(
            _CELL_ERROR * min_costs, 2 * _METRE_IN_RADIANS
        )

        grid_centres = np.array([batch[axis].to_numpy() for axis in _CENTRE_COLUMNS])
        candidates = np.array(
            [
                _normalise(medians + fraction * (grid_centres - medians))
                for fraction in _BACKTRACK_FRACTIONS
            ]
        )
        distance_bounds = (
            np.hypot(_angles(candidate[:, group_ids], points), spreads)
            for candidate in candidates
        )
        excess = np.array(
            [
                np.bincount(group_ids, weights * bound) - cost_limits
                for bound in distance_bounds
            ]
        )
        # Pick the first candidate within tolerance, falling back to the one with the lowest cost.
        centres = np.choose(excess.clip(0).argmin(axis=0), candidates)
        names = [batch.schema.names[0], *_AXES, "is_close"]
        yield pa.record_batch(
            [batch[0], *centres, excess.min(axis=0) <= 0], names=names
        )


def _solve_medians(
    points: np.ndarray, weights: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return each group's median. ``points`` has one row per axis and contiguous columns per group."""
    group_offsets = np.unique(group_ids, return_index=True)[1]
    means = np.add.reduceat(points * weights, group_offsets, axis=1)
    # Perturb the mean so that it has a direction even when antipodal points cancel out.
    centres = _run_weiszfeld(
        _normalise(means + _METRE_IN_RADIANS * points[:, group_offsets]),
        points,
        weights,
        group_ids,
    )
    angles = _angles(centres[:, group_ids], points)
    costs = np.bincount(group_ids, weights * angles)

    # Any better centre lies within twice the cost. Distance is only convex up to a quarter circle,
    # so wider groups may be at a local minimum. Restart those from each region within that range.
    is_wide = np.maximum.reduceat(angles, group_offsets) + 2 * costs > np.pi / 2
    seeds = np.flatnonzero(is_wide[group_ids] & (angles <= 2 * costs[group_ids]))
    regions = np.vstack([group_ids, np.rint(points * _REGIONS_PER_RADIUS).astype(int)])[
        :, seeds
    ]
    seeds = seeds[np.unique(regions, axis=1, return_index=True)[1]]
    while len(seeds):
        groups, next_indices = np.unique(group_ids[seeds], return_index=True)
        initial_centres = centres.copy()
        mask = np.isin(group_ids, groups)
        initial_centres[:, groups], seeds = points[:, seeds[next_indices]], np.delete(
            seeds, next_indices
        )
        candidates = _run_weiszfeld(
            initial_centres, points[:, mask], weights[mask], group_ids[mask]
        )
        distances = _angles(candidates[:, group_ids[mask]], points[:, mask])
        candidate_costs = np.bincount(
            group_ids[mask], weights[mask] * distances, len(costs)
        )
        improved = groups[candidate_costs[groups] < costs[groups]]
        centres[:, improved], costs[improved] = (
            candidates[:, improved],
            candidate_costs[improved],
        )
    return centres


def _run_weiszfeld(
    centres: np.ndarray, points: np.ndarray, weights: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Run Weiszfeld's algorithm on the sphere, skipping groups once they have converged."""
    groups, group_ids = np.unique(group_ids, return_inverse=True)
    for _ in range(_MAX_ITERATIONS):
        if not len(groups):
            return centres
        current_centres = centres[:, groups[group_ids]]
        angles = _angles(current_centres, points)
        directions = _normalise(
            points - current_centres * (points * current_centres).sum(axis=0)
        )
        # Smooth the distance to avoid division by zero when a centre coincides with a point.
        smoothing = (
            _GRADIENT_TOLERANCE * np.bincount(group_ids, weights * angles)
            + _METRE_IN_RADIANS / 100
        )
        scaled_weights = weights / np.hypot(angles, smoothing[group_ids])
        neg_gradients = np.array(
            [np.bincount(group_ids, scaled_weights * angles * d) for d in directions]
        )
        is_active = np.linalg.norm(neg_gradients, axis=0) > _GRADIENT_TOLERANCE
        steps = (
            neg_gradients[:, is_active]
            / np.bincount(group_ids, scaled_weights)[is_active]
        )
        groups = groups[is_active]
        centres[:, groups] = _normalise(centres[:, groups] + steps)
        mask = is_active[group_ids]
        points, weights, group_ids = (
            points[:, mask],
            weights[mask],
            is_active.cumsum()[group_ids[mask]] - 1,
        )
    raise ArithmeticError(
        f"{len(groups)} centres did not settle in {_MAX_ITERATIONS} steps"
    )


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 2 * np.arctan2(np.linalg.norm(a - b, axis=0), np.linalg.norm(a + b, axis=0))


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
