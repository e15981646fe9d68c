"""Customer and seller locations, and the shipping distances between them.

Customers and sellers are located at their zip prefix centroid. Nearly every seller has one site and
needs only a lookup join. Chain sellers have too many sites to join to each shipment, so distances
are computed once per destination, using a salted join whose parallelism scales with the site count.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from marketspark.functions.sphere import Position, distance_km
from marketspark.functions.values import alias_columns, weighted_mean
from marketspark.operators.joins import lookup_join, salted_join, union_by_name
from marketspark.session import get_shuffle_partitions
from marketspark.sources.catalog import Marketplace
from marketspark.sources.workspace import scratch_table

ZIP = "geolocation_zip_code_prefix"
SELLER_ZIP = "seller_zip_code_prefix"
CUSTOMER_ZIP = "customer_zip_code_prefix"

SAMPLE_POINT = Position(lat="geolocation_lat", lng="geolocation_lng")
SELLER_POSITION = Position(lat="seller_lat", lng="seller_lng")
CUSTOMER_POSITION = Position(lat="customer_lat", lng="customer_lng")

# A seller with more zip prefixes than this is treated as a chain.
MAX_SITES = 8
_SITES_PER_SALT = 32
# Maximum order and item rows per task, since each task sorts and aggregates its stops by order.
STOPS_PER_TASK = 1 << 18


def zip_centroids(market: Marketplace) -> DataFrame:
    """Return the mean latitude and longitude of each zip prefix, including outliers."""
    means = [avg(coordinate).alias(coordinate) for coordinate in SAMPLE_POINT]
    points = market.geolocation().filter(col(ZIP).isNotNull())
    return points.groupBy(ZIP).agg(*means, count("*").alias("n_points"))


def centroids_for_role(market: Marketplace, role: str) -> DataFrame:
    """Return the zip centroids with column names prefixed by ``role`` ("seller" or "customer")."""
    return zip_centroids(market).select(
        col(ZIP).alias(f"{role}_zip_code_prefix"),
        col(SAMPLE_POINT.lng).alias(f"{role}_lng"),
        col(SAMPLE_POINT.lat).alias(f"{role}_lat"),
    )


def with_coordinates(market: Marketplace, rows: DataFrame, role: str) -> DataFrame:
    """Add seller or customer coordinates by zip prefix, dropping rows where either is missing."""
    centroids = centroids_for_role(market, role).filter(
        Position(f"{role}_lat", f"{role}_lng").is_known()
    )
    return lookup_join(rows, centroids, f"{role}_zip_code_prefix")


def with_customer(market: Marketplace, orders: DataFrame, *columns: str) -> DataFrame:
    """Left join the given customer columns onto orders; they are null for unknown customers."""
    return lookup_join(
        orders, market.customers("customer_id", *columns), "customer_id", "left"
    )


def route_distance(market: Marketplace) -> DataFrame:
    """Return the distance for each pair of seller and customer zip prefixes that has an order."""
    shipments = market.items("order_id", "seller_id")
    with_customer_zip = lookup_join(shipments, _order_zip_prefixes(market), "order_id")
    destinations = with_customer_zip.select("seller_id", CUSTOMER_ZIP).distinct()
    chains = _find_chain_sellers(market)
    routes = lookup_join(
        destinations, _seller_sites(market, without=chains), "seller_id"
    )
    if chains:
        routes = union_by_name(
            [routes, _with_chain_sites(destinations, _seller_sites(market), chains)]
        )
    routes = routes.select(col(ZIP).alias(SELLER_ZIP), CUSTOMER_ZIP).distinct()
    routes = lookup_join(
        routes, centroids_for_role(market, "seller"), SELLER_ZIP, "left"
    )
    routes = lookup_join(
        routes, centroids_for_role(market, "customer"), CUSTOMER_ZIP, "left"
    )
    return routes.withColumn(
        "distance_km", distance_km(SELLER_POSITION, CUSTOMER_POSITION)
    )


def build_shipment_legs(
    market: Marketplace, shipments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the rows of ``join_seller_sites`` with ``km`` and the ``order`` struct, where known.

    Exactly one row per shipment is flagged ``is_first``. Orders and shipments get coordinates from
    a single join, then are matched in a window with one row per seller and site of an order.
    A chain's shipment is a single row, with the mean ``km`` over all its geolocated ``listings``.
    """
    orders_with_zip = with_customer(market, orders, CUSTOMER_ZIP)
    chains = _find_chain_sellers(market)
    order_struct = struct(*orders.columns).alias("order")
    customer_stops = orders_with_zip.select(
        "order_id", order_struct, col(CUSTOMER_ZIP).alias(ZIP)
    )
    n_tasks = _estimate_stop_partitions(market)
    stops = join_seller_sites(
        market, shipments, customer_stops, without=chains, n_tasks=n_tasks
    )
    shipment_key = struct(isnull("order"), "seller_id")
    order_window = Window.partitionBy("order_id").orderBy(isnull("order"), "seller_id")
    full_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_customer_value(column: str) -> Column:
        return first(when(isnotnull("order"), col(column))).over(full_window)

    is_first = ~lag(shipment_key).over(order_window).eqNullSafe(shipment_key)
    flag_cols = {"is_leg": isnull("order"), "is_first": is_first}
    customer_cols = {"order": get_customer_value("order")} | dict(
        zip(CUSTOMER_POSITION, map(get_customer_value, SAMPLE_POINT))
    )
    legs = stops.withColumns(flag_cols | customer_cols).filter("is_leg")
    legs = legs.withColumn("km", distance_km(SAMPLE_POINT, CUSTOMER_POSITION))
    return (
        _with_chain_mean_distances(market, scratch_table(legs), chains)
        if chains
        else legs
    )


def join_seller_sites(
    market: Marketplace,
    shipments: DataFrame,
    *other_stops: DataFrame,
    without: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return one row per shipment and seller zip prefix, with its ``listings`` count and centroid.

    Shipments are kept, with nulls, if the seller has no zip prefix or appears in ``without``.
    ``other_stops`` must already have a zip prefix. The result is repartitioned by order, into
    ``n_tasks`` partitions if given.
    """
    stops = union_by_name(
        [
            lookup_join(shipments, _seller_sites(market, without), "seller_id", "left"),
            *other_stops,
        ]
    )
    geocoded = lookup_join(stops, zip_centroids(market), ZIP, "left")
    return (
        geocoded.repartition(n_tasks, "order_id")
        if n_tasks
        else geocoded.repartition("order_id")
    )


def _estimate_stop_partitions(market: Marketplace) -> int | None:
    """Estimate the partition count for the stops, or return None if Spark's default is enough."""
    rows = market.items("order_id").select().union(market.orders("order_id").select())
    required_partitions = ceil(rows.count() / STOPS_PER_TASK)
    spark = rows.sparkSession
    default_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return required_partitions if required_partitions > default_partitions else None


def _seller_sites(market: Marketplace, without: DataFrame | None = None) -> DataFrame:
    """Count ``listings`` by seller and zip prefix, excluding the sellers in ``without``."""
    listings = (
        market.sellers("seller_id", SELLER_ZIP)
        .dropna()
        .withColumnRenamed(SELLER_ZIP, ZIP)
    )
    sites = listings.groupBy("seller_id", ZIP).agg(count("*").alias("listings"))
    return lookup_join(sites, without, "seller_id", "left_anti") if without else sites


def _find_chain_sellers(market: Marketplace) -> DataFrame | None:
    """Return the chain sellers with the number of ``salts`` for each, or None if there are none."""
    chains = (
        _seller_sites(market)
        .groupBy("seller_id")
        .count()
        .filter(col("count") > MAX_SITES)
    )
    if chains.isEmpty():
        return None
    n_tasks = lit(get_shuffle_partitions(chains.sparkSession))
    n_salts = least(F.ceil(col("count") / _SITES_PER_SALT), n_tasks)
    return scratch_table(chains.select("seller_id", n_salts.alias("salts")))


def _with_chain_sites(
    destinations: DataFrame, sites: DataFrame, chains: DataFrame
) -> DataFrame:
    """Pair each chain's distinct ``destinations`` with all of its ``sites`` using a salted join."""
    destinations, sites = (
        lookup_join(df, chains, "seller_id") for df in (destinations, sites)
    )
    return salted_join(
        destinations.distinct(), sites, ["seller_id", "salts"], col("salts")
    )


def _with_chain_mean_distances(
    market: Marketplace, legs: DataFrame, chains: DataFrame
) -> DataFrame:
    """Fill in ``km`` and ``listings`` for chain sellers' legs. Distances are summed map-side."""
    route_keys = ["seller_id", *CUSTOMER_POSITION]
    sites = lookup_join(_seller_sites(market), zip_centroids(market), ZIP)
    pairs = _with_chain_sites(legs.select(route_keys), sites, chains)
    pairs = pairs.withColumn("km", distance_km(SAMPLE_POINT, CUSTOMER_POSITION))
    geocoded_listings = F.sum(when(isnotnull("km"), col("listings")))
    route_stats = struct(
        *alias_columns(
            km=weighted_mean("km", col("listings")), listings=geocoded_listings
        )
    )
    route_means = pairs.groupBy(route_keys).agg(route_stats.alias("chain"))
    filled_cols = {
        name: coalesce(col("chain")[name], name) for name in ("km", "listings")
    }
    return (
        lookup_join(legs, route_means, route_keys, "left")
        .withColumns(filled_cols)
        .drop("chain")
    )


def _order_zip_prefixes(market: Marketplace) -> DataFrame:
    customer_zips = market.customers("customer_id", CUSTOMER_ZIP).dropna()
    return lookup_join(
        market.orders("order_id", "customer_id"), customer_zips, "customer_id"
    )
