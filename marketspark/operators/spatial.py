"""Exact radius and nearest-neighbour joins on the sphere.

Points are converted to unit vectors and indexed on a cubic grid. An origin is compared only with
targets in the few cells that its search radius overlaps, so every join is an equi-join on the cell.
Origins and targets need finite coordinates and must not share column names.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    sequence,
    struct,
)

from marketspark.functions.sphere import (
    EARTH_RADIUS_KM,
    Position,
    distance_km,
    to_unit_vector,
)
from marketspark.operators.joins import lookup_join, salted_join

_CELL_COLUMNS = ("_level", "_cell_x", "_cell_y", "_cell_z")
# A level 0 cell covers the whole Earth. Each level halves the edge length, down to about 400 m.
_FINEST_LEVEL = 16
# Salting spreads the origins of a skewed cell across this many tasks.
_NUM_SALTS = 8
# Distances in km that match to this many decimals are tied. The tolerance keeps all ties in range.
_TIE_DECIMALS = 6
_TOLERANCE_KM = 1e-5


def radius_join(
    origins: DataFrame,
    origin: Position,
    targets: DataFrame,
    target: Position,
    radius_km: float,
) -> DataFrame:
    """Join each origin to every target at most ``radius_km`` away, adding ``distance_km``."""
    search_radius = lit(radius_km + _TOLERANCE_KM)
    target_cells = _with_grid_cell(
        targets.withColumn("_level", _grid_level_for_radius(search_radius)), target
    )
    candidates = _find_candidate_pairs(
        origins, origin, search_radius, target_cells, target
    )
    return candidates.filter(col("distance_km") <= radius_km)


def nearest_neighbour_join(
    origins: DataFrame,
    origin: Position,
    targets: DataFrame,
    target: Position,
    tie_breaker: str,
) -> DataFrame:
    """Join each distinct origin to its nearest target at any distance, adding ``distance_km``.

    Any target that shares a cell with the origin, at any level, gives an upper bound on the nearest
    distance. A search within that bound, on cells of matching size, then finds the nearest target.
    Ties are broken by the lowest ``tie_breaker`` value.
    """
    all_levels = explode(sequence(lit(0), lit(_FINEST_LEVEL)))
    target_cells = _with_grid_cell(targets.withColumn("_level", all_levels), target)
    representatives = target_cells.groupBy(*_CELL_COLUMNS).agg(
        F.min(struct(*target)).alias("_witness")
    )
    origin_cells = _with_grid_cell(origins.withColumn("_level", all_levels), origin)
    with_bounds = (
        lookup_join(
            origin_cells,
            representatives.select(*_CELL_COLUMNS, "_witness.*"),
            _CELL_COLUMNS,
        )
        .groupBy(*origins.columns)
        .agg(F.min(distance_km(origin, target)).alias("_bound"))
    )
    candidates = _find_candidate_pairs(
        with_bounds, origin, col("_bound") + _TOLERANCE_KM, target_cells, target
    )
    sort_key = struct(F.round("distance_km", _TIE_DECIMALS), tie_breaker)
    nearest = min_by(struct(*targets.columns, "distance_km"), sort_key).alias("_best")
    return (
        candidates.filter(col("distance_km") <= col("_bound") + _TOLERANCE_KM)
        .groupBy(*origins.columns)
        .agg(nearest)
        .select(*origins.columns, "_best.*")
    )


def _find_candidate_pairs(
    origins: DataFrame,
    origin: Position,
    radius_km: Column,
    target_cells: DataFrame,
    target: Position,
) -> DataFrame:
    """Pair origins with targets in cells within the search radius, at most two cells per axis."""
    angular_radius = radius_km / EARTH_RADIUS_KM
    probes = origins.withColumn("_level", _grid_level_for_radius(radius_km))
    for name, axis in zip(_CELL_COLUMNS[1:], to_unit_vector(origin)):
        cell_range = sequence(
            _cell_index(axis - angular_radius), _cell_index(axis + angular_radius)
        )
        probes = probes.withColumn(name, explode(cell_range))
    pairs = salted_join(probes, target_cells, _CELL_COLUMNS, _NUM_SALTS).drop(
        *_CELL_COLUMNS
    )
    return pairs.withColumn("distance_km", distance_km(origin, target))


def _grid_level_for_radius(radius_km: Column) -> Column:
    """Return the finest grid level whose cell width is at least twice the radius."""
    level = floor(math.log2(2 * EARTH_RADIUS_KM) - log2(radius_km))
    return greatest(least(level, lit(_FINEST_LEVEL)), lit(0)).cast("int")


def _with_grid_cell(df: DataFrame, position: Position) -> DataFrame:
    return df.withColumns(
        dict(zip(_CELL_COLUMNS[1:], map(_cell_index, to_unit_vector(position))))
    )


def _cell_index(axis: Column) -> Column:
    return floor((axis + 2) / 4 * F.pow(2, col("_level")))
