"""Clustering for seller segmentation and delivery hub placement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, log

from marketspark.functions.sphere import Position, distance_km, to_unit_vector
from marketspark.functions.values import alias_columns
from marketspark.operators.clustering import Clustering, points_to_literal, euclidean
from marketspark.operators.statistics import standardize
from marketspark.plans import places, sellers
from marketspark.plans.places import CUSTOMER_POSITION, CUSTOMER_ZIP
from marketspark.session import run_concurrently
from marketspark.sources.catalog import Marketplace
from marketspark.sources.workspace import materialize

SEGMENT_FEATURES = (
    "delay_to_carrier",
    "wait_time",
    "review_score",
    "months_on_platform",
    "log_quantity",
)
# A hub has converged once it is within this distance of the centroid of its orders.
_HUB_TOLERANCE_KM = 2.0


def cluster_sellers(
    market: Marketplace, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Segment rated sellers by speed, score, tenure and size. Segment 1 is the largest.

    Features are standardized, and the lowest-cost fit of ``n_init`` initializations is used.
    """
    seller_metrics = sellers.economics_per_seller(market).withColumn(
        "log_quantity", log("quantity")
    )
    profiles = materialize(
        seller_metrics.select("seller_id", *SEGMENT_FEATURES).dropna()
    )
    clustering = Clustering(standardize(profiles, SEGMENT_FEATURES), SEGMENT_FEATURES)
    results = run_concurrently(
        profiles.sparkSession,
        lambda seed: clustering.fit(n_clusters, seed=seed),
        range(n_init),
    )
    best = min(results, key=lambda result: result.cost)
    centroid = points_to_literal(best.means)[col("cluster") - 1]
    features = [col(name) for name in SEGMENT_FEATURES]
    distance = euclidean(features, [centroid[axis] for axis in range(len(features))])
    return clustering.assign(best.centres).select(
        "seller_id", *alias_columns(segment_id="cluster", distance_to_centre=distance)
    )


def place_delivery_hubs(market: Marketplace, n_hubs: int = 10) -> DataFrame:
    """Place hubs close to demand and assign each geocoded zip prefix with orders to the nearest.

    The result is never worse than the baseline of one hub in each of the busiest prefixes.
    """
    orders_with_zip = places.with_customer(
        market, market.orders("customer_id"), CUSTOMER_ZIP
    )
    order_counts = orders_with_zip.groupBy(CUSTOMER_ZIP).agg(
        count("*").alias("n_orders")
    )
    demand = materialize(places.with_coordinates(market, order_counts, "customer"))
    clustering = Clustering(
        demand, CUSTOMER_POSITION, "n_orders", _great_circle_distance, _HUB_TOLERANCE_KM
    )
    placement = clustering.fit(n_hubs, embedding=to_unit_vector(CUSTOMER_POSITION))

    by_demand = demand.orderBy(desc("n_orders"), CUSTOMER_ZIP).select(
        *CUSTOMER_POSITION
    )
    baseline_centres = [tuple(position) for position in by_demand.take(n_hubs)]
    if clustering.cost(baseline_centres) < placement.cost:
        placement = clustering.settle(baseline_centres, n_hubs)

    hub_cols = alias_columns(
        hub_id="cluster", hub_lat=col("centre")[0], hub_lng=col("centre")[1]
    )
    assignments = clustering.assign(placement.centres)
    return assignments.select(
        CUSTOMER_ZIP, "n_orders", *hub_cols, col("distance").alias("distance_km")
    )


def _great_circle_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return distance_km(Position(*a), Position(*b))
