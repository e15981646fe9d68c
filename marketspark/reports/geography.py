"""Reports on seller-to-customer proximity and the quality of zip prefix coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketspark.functions.sphere import Position, distance_km
from marketspark.functions.values import alias_columns, total
from marketspark.operators.geometric_median import geometric_medians
from marketspark.operators.joins import lookup_join
from marketspark.operators.ordered import column_medians
from marketspark.operators.spatial import nearest_neighbour_join, radius_join
from marketspark.plans import places
from marketspark.plans.places import (
    CUSTOMER_POSITION,
    CUSTOMER_ZIP,
    SAMPLE_POINT,
    SELLER_POSITION,
    SELLER_ZIP,
    ZIP,
)
from marketspark.sources.catalog import Marketplace
from marketspark.sources.workspace import materialize, scratch_table

_CENTRE = Position(lat="centre_lat", lng="centre_lng")


def nearest_seller(market: Marketplace) -> DataFrame:
    """Find the nearest seller prefix for each geocoded customer prefix, with no distance limit."""
    seller_zips = (
        _seller_listings(market).groupBy(SELLER_ZIP).agg(count("*").alias("n_sellers"))
    )
    seller_zips = materialize(places.with_coordinates(market, seller_zips, "seller"))
    pairs = nearest_neighbour_join(
        _customer_prefix_centroids(market),
        CUSTOMER_POSITION,
        seller_zips,
        SELLER_POSITION,
        SELLER_ZIP,
    )
    return pairs.select(
        CUSTOMER_ZIP, "n_customers", SELLER_ZIP, "distance_km", "n_sellers"
    )


def sellers_in_range(market: Marketplace, radius_km: float = 25.0) -> DataFrame:
    """Count the seller prefixes and distinct sellers in range of each geocoded customer prefix.

    Single-site sellers are summed directly. Multi-site sellers could be double-counted, so their
    prefix sets (``footprint``) are first deduplicated per customer prefix.
    """
    prefix_sets = scratch_table(_group_by_prefix_set(market))
    is_multi_site = col("footprint.n_sites") > 1
    n_single = total(when(~is_multi_site, col("n_sellers"))).alias("n_single")
    seller_zips = places.with_coordinates(
        market, prefix_sets.groupBy(SELLER_ZIP).agg(n_single), "seller"
    )

    customer_zips = _customer_prefix_centroids(market)
    pairs = radius_join(
        customer_zips, CUSTOMER_POSITION, seller_zips, SELLER_POSITION, radius_km
    )
    pairs = materialize(pairs.select(CUSTOMER_ZIP, SELLER_ZIP, "n_single"))
    single_site_counts = pairs.groupBy(CUSTOMER_ZIP).agg(
        *alias_columns(zips=count("*"), singles=F.sum("n_single"))
    )
    multi_site_counts = (
        lookup_join(pairs, prefix_sets.filter(is_multi_site), SELLER_ZIP)
        .select(CUSTOMER_ZIP, "footprint.*", "n_sellers")
        .distinct()
        .groupBy(CUSTOMER_ZIP)
        .agg(F.sum("n_sellers").alias("chains"))
    )
    return (
        customer_zips.join(single_site_counts, CUSTOMER_ZIP, "left")
        .join(multi_site_counts, CUSTOMER_ZIP, "left")
        .select(
            CUSTOMER_ZIP,
            "n_customers",
            zeroifnull("zips").alias("n_seller_zips"),
            (zeroifnull("singles") + zeroifnull("chains")).alias("n_sellers"),
        )
    )


def find_outlier_points(market: Marketplace, threshold_km: float = 50.0) -> DataFrame:
    """Return distinct sample points over ``threshold_km`` from their prefix's median position."""
    points = market.geolocation().filter(col(ZIP).isNotNull() & SAMPLE_POINT.is_known())
    centres = scratch_table(
        column_medians(points, [ZIP], SAMPLE_POINT).toDF(ZIP, *_CENTRE)
    )
    return (
        lookup_join(points, centres, ZIP)
        .withColumn("distance_km", distance_km(SAMPLE_POINT, _CENTRE))
        .filter(col("distance_km") > threshold_km)
        .groupBy(ZIP, *SAMPLE_POINT)
        .agg(*alias_columns(n_rows=count("*"), distance_km=F.max("distance_km")))
    )


def robust_centres(market: Marketplace) -> DataFrame:
    """Compute the geometric median of each prefix's valid points, which is robust to outliers."""
    is_valid = col(SAMPLE_POINT.lat).between(-90, 90) & col(SAMPLE_POINT.lng).between(
        -180, 180
    )
    points = market.geolocation().filter(col(ZIP).isNotNull() & is_valid)
    centres = scratch_table(geometric_medians(points, ZIP, SAMPLE_POINT))
    mean_distance = avg(distance_km(SAMPLE_POINT, _CENTRE))
    return (
        lookup_join(points, centres, ZIP)
        .groupBy(ZIP, *_CENTRE)
        .agg(*alias_columns(n_points=count("*"), mean_distance_km=mean_distance))
        .select(ZIP, "n_points", *_CENTRE, "mean_distance_km")
    )


def _seller_listings(market: Marketplace) -> DataFrame:
    return market.sellers("seller_id", SELLER_ZIP).dropna().distinct()


def _group_by_prefix_set(market: Marketplace) -> DataFrame:
    """Count sellers per zip prefix, grouping those listed at the same set of prefixes.

    A set is identified by its size, min, max and checksum, so it never has to be collected.
    """
    listings = _seller_listings(market)
    prefix_set_key = struct(
        count("*").alias("n_sites"),
        F.min(SELLER_ZIP).alias("lowest"),
        F.max(SELLER_ZIP).alias("highest"),
        bit_xor(xxhash64(SELLER_ZIP)).alias("checksum"),
    )
    sellers = listings.groupBy("seller_id").agg(prefix_set_key.alias("footprint"))
    grouped = lookup_join(listings, sellers, "seller_id").groupBy(
        "footprint", SELLER_ZIP
    )
    return grouped.agg(count("*").alias("n_sellers"))


def _customer_prefix_centroids(market: Marketplace) -> DataFrame:
    customers = market.customers(CUSTOMER_ZIP)
    customer_zips = customers.groupBy(CUSTOMER_ZIP).agg(count("*").alias("n_customers"))
    return materialize(places.with_coordinates(market, customer_zips, "customer"))
