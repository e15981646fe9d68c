"""Tests comparing distributed operators with brute-force results on multi-partition groups."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from marketspark.functions.sphere import Position
from marketspark.operators import statistics
from marketspark.operators.clustering import Clustering
from marketspark.operators.components import connected_components
from marketspark.operators.cooccurrence import (
    find_connecting_pairs,
    find_cooccurring_pairs,
)
from marketspark.operators.density import kernel_density
from marketspark.operators.frequent import heavy_hitters
from marketspark.operators.geometric_median import geometric_medians
from marketspark.operators.joins import null_safe_join, lookup_join
from marketspark.operators.ordered import quantile, scan, value_positions
from marketspark.operators.spatial import nearest_neighbour_join, radius_join
from marketspark.operators.statistics import correlations, standardize
from marketspark.sources.workspace import ScratchTables
from tests import brute_force
from tests.support import assert_rows, frame, recorded_stages, list_scratch_dirs

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

ORIGIN = Position("lat", "lng")
TARGET = Position("target_lat", "target_lng")


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = frame(spark, "key string, a int", [("x", 1), (None, 2), ("y", 3)])
    right_df = frame(spark, "key string, b int", [("x", 10), (None, 20)])
    assert_rows(
        lookup_join(left_df, right_df, "key", "left"),
        [("x", 1, 10), (None, 2, None), ("y", 3, None)],
    )
    assert_rows(
        null_safe_join(left_df, right_df, ["key"]), [("x", 1, 10), (None, 2, 20)]
    )


@pytest.mark.parametrize("descending", [False, True])
def test_scan_computes_sums_and_lags_across_range_partitions(spark, descending):
    choice = random.Random(1).choice
    sizes = {"hot": 300, None: 90, "small": 3, "single": 1}
    values = {
        group: [choice([None, None, -2, 5]) for _ in range(n)]
        for group, n in sizes.items()
    }
    sign = -1 if descending else 1
    expected = [
        (group, sign * index, value, running_sum, sum(filter(None, series)), prev_value)
        for group, series in values.items()
        for index, (value, running_sum, prev_value) in enumerate(
            zip(series, accumulate(v or 0 for v in series), [None, *series])
        )
    ]
    result = scan(
        frame(spark, "g string, place int, value int", [row[:3] for row in expected]),
        group=["g"],
        order=["place"],
        descending=descending,
        running={"so_far": "value"},
        totals={"all": "value"},
        previous={"before": "value"},
    )
    assert_rows(result, expected)


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(2)
    groups = {
        "hot": rng.normal(size=1000).tolist(),
        "ties": rng.integers(0, 4, 301).astype(float).tolist(),
        "two": [1.0, 2.0],
        None: [7.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    positions_df = value_positions(frame(spark, "g string, v double", rows), ["g"], "v")
    result = positions_df.groupBy("g").agg(*[quantile("v", p) for p in probabilities])
    assert_rows(
        result,
        [(g, *np.quantile(values, probabilities)) for g, values in groups.items()],
    )


def test_constant_column_has_null_correlation_and_standardizes_to_zero(spark):
    df = frame(
        spark,
        "a int, cube int, same double",
        [(n, -(n**3), 0.1) for n in (-1, 0, 1, 5)],
    )
    pearson = np.corrcoef([-1, 0, 1, 5], [1, 0, -1, -125])[0, 1]
    assert_rows(
        correlations(df, df.columns),
        [
            ("a", "cube", pearson, -1),
            ("a", "same", None, None),
            ("cube", "same", None, None),
        ],
    )
    scaled_df = standardize(df.where("a < 5"), ["a", "same"]).select("a", "same")
    assert_rows(scaled_df, [(-1, 0), (0, 0), (1, 0)])


def test_wide_table_correlations_exclude_rows_with_nulls(spark):
    values = np.random.default_rng(7).integers(0, 9, (20, 26))
    columns = [f"c{index:02d}" for index in range(26)]
    schema = ", ".join(f"{name} int" for name in columns)
    df = frame(spark, schema, [*values.tolist(), [None, *[99] * 25]])
    matrix = np.corrcoef(values.T)
    expected = [
        (columns[a], columns[b], matrix[a, b]) for a, b in combinations(range(26), 2)
    ]
    assert_rows(correlations(df, columns).drop("spearman"), expected)


def test_ranking_keeps_records_per_task_bounded(spark, monkeypatch):
    monkeypatch.setattr(statistics, "VALUES_PER_TASK", 10_000)
    pdf = pd.DataFrame(
        np.random.default_rng(8).random((80_000, 4)).round(5), columns=[*"abcd"]
    )
    df = spark.createDataFrame(pdf)
    with recorded_stages(spark) as stages:
        pearson, spearman = pdf.corr(), pdf.rank().corr()
        expected = [
            (a, b, pearson[a][b], spearman[a][b]) for a, b in combinations("abcd", 2)
        ]
        assert_rows(correlations(df, df.columns), expected)
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 20_000
    )


@pytest.mark.parametrize(("bins", "tolerance"), [(None, 1e-7), (64, 0.01)])
def test_kernel_density_matches_brute_force(spark, bins, tolerance):
    rng = np.random.default_rng(3)
    valid_groups = {
        "far outlier": [*rng.normal(size=2000).tolist(), 1e5],
        "large offset": (1e6 + rng.normal(size=50)).tolist(),
        "two values": [1.0, 1.0, 4.0],
    }
    skipped_groups = {"constant": [0.1] * 9, "single": [1.0], None: [1.0, 2.0]}
    invalid_values = [None, float("nan"), float("inf")]
    rows = [
        (g, v)
        for g, values in (valid_groups | skipped_groups).items()
        for v in [*values, *invalid_values]
    ]
    df = frame(spark, "g string, v double", rows)
    result = kernel_density(df, "v", "g", bins_per_bandwidth=bins).toPandas()
    assert set(result.g) == set(valid_groups)
    for group, curve in result.sort_values("grid_index").groupby("g"):
        x, density = brute_force.density_curve(valid_groups[group])
        assert curve.x.tolist() == pytest.approx(x, rel=1e-9)
        assert curve.density.tolist() == pytest.approx(
            density, abs=tolerance * density.max()
        )


@pytest.mark.parametrize("limit", [2, 8, 1000])
def test_cooccurring_pairs_are_independent_of_large_basket_threshold(spark, limit):
    sample = random.Random(4).sample
    baskets = [
        sample(range(120), size) for size in [100, 60, 60, 20, 9, 9, *[3] * 80, 1]
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for _, item in basket_items)
    df = frame(spark, "b int, i int", basket_items)
    result = find_cooccurring_pairs(df, "b", "i", big_above=limit, tile_size=limit)
    assert_rows(
        result,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )


def test_cooccurrence_of_two_large_baskets_scales_with_overlap(spark):
    first_df = spark.range(200_000).selectExpr("1 AS b", "id AS i")
    second_df = spark.range(199_900, 350_000).selectExpr("2 AS b", "id AS i")
    assert (
        find_cooccurring_pairs(first_df.union(second_df), "b", "i").count()
        == 100 * 99 // 2
    )


def test_identical_large_baskets_produce_star_graph(spark):
    basket_items_df = spark.range(200_000).selectExpr("id % 2 AS b", "id div 2 AS i")
    with ScratchTables() as scratch:
        edges_df = find_connecting_pairs(basket_items_df, "b", "i", scratch)
        assert_rows(edges_df.groupBy("item_a").count(), [(0, 100_000)])


def test_connected_components_of_chain_star_and_clique(spark):
    components = [
        range(0, 300),
        range(1000, 1200),
        range(2000, 2006),
        range(3000, 3002),
    ]
    chain, star, clique, pair = components
    edges = [
        *pairwise(chain),
        *[(star[-1], leaf) for leaf in star],
        *combinations(clique, 2),
    ]
    edges += [tuple(pair), tuple(pair)[::-1], (4000, 4000), (None, 4001)]
    dirs_before = list_scratch_dirs(spark)
    result = connected_components(frame(spark, "u int, v int", edges), "u", "v")
    assert len(list_scratch_dirs(spark) - dirs_before) == 1
    assert_rows(
        result,
        [
            (node, component[0], len(component))
            for component in components
            for node in component
        ],
    )


@pytest.fixture(scope="module")
def places():
    """Generate origins and targets in a city, near a pole, across the antimeridian and worldwide."""
    rng = np.random.default_rng(5)

    def generate_points(count):
        boxes = [
            ((-23, -19), (0.3, 0.3)),
            ((89.8, 0), (0.2, 180)),
            ((5, 180), (0.2, 0.3)),
        ]
        clusters = [
            centre + rng.uniform(-1, 1, (count, 2)) * size for centre, size in boxes
        ]
        global_points = rng.uniform(-1, 1, (count // 4, 2)) * (90, 180)
        return np.vstack([*clusters, global_points, [(0, 0), (0, 0)]])

    return generate_points(80), generate_points(20)


def make_spatial_join_inputs(spark, origins, targets):
    def to_rows(points):
        return [
            (point_id, float(lat), float(lng))
            for point_id, (lat, lng) in enumerate(points)
        ]

    left_df = frame(spark, "origin int, lat double, lng double", to_rows(origins))
    right_df = frame(
        spark, "target int, target_lat double, target_lng double", to_rows(targets)
    )
    return left_df, ORIGIN, right_df, TARGET


@pytest.mark.parametrize("radius", [0.0, 25.0, 30_000.0])
def test_radius_join_matches_brute_force(spark, places, radius):
    distances = brute_force.great_circle_km(places[0][:, None], places[1][None])
    result = radius_join(*make_spatial_join_inputs(spark, *places), radius).select(
        "origin", "target"
    )
    assert_rows(result, np.argwhere(distances <= radius).tolist())


@pytest.mark.parametrize("n_targets", [None, 1])
def test_nearest_neighbour_join_has_no_distance_limit(spark, places, n_targets):
    origins = places[0]
    targets = places[1][:n_targets]
    origins = np.vstack([origins, (-targets[0, 0], targets[0, 1] + 180)])
    distances = brute_force.great_circle_km(origins[:, None], targets[None]).round(6)
    result = nearest_neighbour_join(
        *make_spatial_join_inputs(spark, origins, targets), tie_breaker="target"
    )
    assert_rows(
        result.select("origin", "target"), enumerate(distances.argmin(axis=1).tolist())
    )


def test_geometric_medians_are_within_half_a_percent_of_optimum(spark):
    rng = np.random.default_rng(6)

    def generate_cluster(centre, stddev, count):
        return (centre + stddev * rng.normal(size=(count, 2))).tolist()

    groups = [
        [(10.0, 20.0)],
        [(10.0, 20.0)] * 5,
        [(10.0, 20.0), (-10.0, -160.0)],
        [(10.0, 20.0), *[(-10.0, -160.0)] * 3],
        [*[(10.0, 20.0)] * 3, (-10.0, -160.0)],
        [(0.0, 0.0)] * 50 + [(0.0, 1.0)] * 51,
        [(0.0, 0.0)] * 51 + [(0.0, 1.0)] * 50,
        [(0.0, 0.0)] * 400 + [(0.0, 1.0)] * 401,
        [(5.0, 179.9), (5.1, -179.9), (4.9, -179.8)],
        [(89.0, lng) for lng in (0.0, 120.0, -120.0)],
        [*generate_cluster((-23, -19), 0.02, 20_000), (23.0, 19.0), (0.0, 0.0)],
        *[
            generate_cluster((-23, -19), 0.02, n)
            + generate_cluster((-19, -23), 0.02, 3)
            for n in range(1, 8)
        ],
        *[(rng.uniform(-1, 1, (n, 2)) * (90, 180)).tolist() for n in range(3, 30)],
    ]
    rows = [
        (group_id, *point) for group_id, points in enumerate(groups) for point in points
    ]
    points = frame(spark, "g int, lat double, lng double", rows)
    medians = geometric_medians(points, "g", ORIGIN).collect()
    assert len(medians) == len(groups)
    for group_id, *median in medians:
        optimal_mean_km = brute_force.grid_search_min_mean_distance(groups[group_id])
        actual_mean_km = brute_force.great_circle_km(median, groups[group_id]).mean()
        assert actual_mean_km <= optimal_mean_km + max(
            0.005 * optimal_mean_km, 0.005
        ), group_id


def test_geometric_median_is_refined_when_grid_is_too_coarse(spark, monkeypatch):
    monkeypatch.setattr("marketspark.operators.geometric_median._CELL_FRACTION", 8)
    points = np.random.default_rng(7).exponential(size=(500, 2)).tolist()
    df = frame(
        spark, "g int, lat double, lng double", [(0, *point) for point in points]
    )
    ((_, *median),) = geometric_medians(df, "g", ORIGIN).collect()
    actual_mean_km = brute_force.great_circle_km(median, points).mean()
    assert actual_mean_km <= 1.005 * brute_force.grid_search_min_mean_distance(points)


def test_geometric_median_of_near_equal_clusters_converges_without_finer_grid(
    spark, monkeypatch
):
    """The larger cluster spans only a few coarse cells because the centre is in neither cluster."""
    monkeypatch.setattr("marketspark.operators.geometric_median._CELL_FRACTION", 1 / 4)
    monkeypatch.setattr(
        "marketspark.operators.geometric_median._FINEST_FRACTION", 1 / 4
    )
    rng = np.random.default_rng(8)
    centres = np.repeat(
        [(10.0, 20.0), (11.0, 19.0), (12.0, 21.0)], (500, 490, 20), axis=0
    )
    groups = [
        centres + rng.normal(0, stddev, centres.shape)
        for stddev in (0.003, 0.01, 0.03, 0.1)
    ]
    rows = [
        (group_id, *point)
        for group_id, points in enumerate(groups)
        for point in points.tolist()
    ]
    medians_df = geometric_medians(
        frame(spark, "g int, lat double, lng double", rows), "g", ORIGIN
    )
    assert medians_df.count() == len(groups)
    for group_id, *median in medians_df.collect():
        actual_mean_km = brute_force.great_circle_km(median, groups[group_id]).mean()
        assert actual_mean_km <= 1.005 * brute_force.grid_search_min_mean_distance(
            groups[group_id].tolist()
        )


def test_geometric_median_raises_if_not_converged_on_finest_grid(spark, monkeypatch):
    for name, value in {
        "_CELL_FRACTION": 8,
        "_FINEST_FRACTION": 8,
        "_MAX_PASSES": 2,
    }.items():
        monkeypatch.setattr(f"marketspark.operators.geometric_median.{name}", value)
    points = np.random.default_rng(7).exponential(size=(500, 2)).tolist()
    df = frame(
        spark, "g int, lat double, lng double", [(0, *point) for point in points]
    )
    with pytest.raises(ArithmeticError, match="1 centres did not settle in 2 passes"):
        geometric_medians(df, "g", ORIGIN)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 210 = 2 THEN -3 END"
    df = spark.range(0, 198_000, 1, 8).selectExpr(
        f"string(coalesce({value_expr}, id)) AS value"
    )
    result = {
        row.value: row for row in heavy_hitters(df, "value", support=0.01).collect()
    }
    assert set(result) == {"-1", "-2"}
    for item, count in [("-1", 66_000), ("-2", 2000)]:
        assert result[item].total == 198_000
        assert abs(result[item].estimate - count) <= 0.0025 * 198_000


def test_clustering_returns_one_centroid_per_distinct_point_when_k_is_larger(spark):
    points_df = frame(spark, "x double", [(0.1,)] * 7 + [(0.7,)] * 3)
    result = Clustering(points_df, ["x"]).fit(5)
    assert [x for (x,) in result.centres] == pytest.approx([0.1, 0.7])


def test_clustering_reseeds_empty_clusters(spark):
    points_df = frame(
        spark, "x double", [(x,) for x in (0.0, 1.0, 2.0, 10.0, 11.0, 30.0)]
    )
    result = Clustering(points_df, ["x"]).settle([(1.0,), (1.0,), (500.0,)], k=3)
    assert (result.centres, result.cost) == ([(1.0,), (10.5,), (30.0,)], 2.5)
