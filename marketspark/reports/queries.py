"""Entry points that build each report with default parameters from a Parquet input directory."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.reports import (
    assortment,
    delivery,
    geography,
    profitability,
    quality,
    satisfaction,
    seller_history,
)
from marketspark.sources.catalog import Marketplace


def seller_removal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute remaining profit as the least profitable sellers are removed, and the best cutoff."""
    return profitability.seller_removal_curve(Marketplace.from_parquet(spark, data_dir))


def product_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's sales and profit before and after delisting loss-making products."""
    return profitability.product_removal_impact(
        Marketplace.from_parquet(spark, data_dir)
    )


def platform_profit_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute platform profit per calendar month from commissions, fees and review costs."""
    return profitability.monthly_profit(Marketplace.from_parquet(spark, data_dir))


def review_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's review cost, in full and prorated within multi-seller orders."""
    return profitability.review_cost_allocation(
        Marketplace.from_parquet(spark, data_dir)
    )


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least profitable products in each category."""
    return profitability.top_products(Marketplace.from_parquet(spark, data_dir))


def seller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and sales for seller cohorts, defined by month of first sale."""
    return seller_history.cohort_retention(Marketplace.from_parquet(spark, data_dir))


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, sales, rank and trailing review score per seller and month."""
    return seller_history.monthly_scorecard(Marketplace.from_parquet(spark, data_dir))


def seller_reputation_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rating as of the purchase time of each of its orders."""
    return seller_history.reputation_at_purchase(
        Marketplace.from_parquet(spark, data_dir)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, sales and freight in a cube over month, category and state."""
    return assortment.sales_cube(Marketplace.from_parquet(spark, data_dir))


def category_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of sales among sellers in each category."""
    return assortment.seller_concentration(Marketplace.from_parquet(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in multiple orders, with their lift."""
    return assortment.bought_together(Marketplace.from_parquet(spark, data_dir))


def product_purchase_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected by repeated co-purchases."""
    return assortment.purchase_families(Marketplace.from_parquet(spark, data_dir))


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.1% of all units, with approximate counts."""
    return assortment.popular_products(Marketplace.from_parquet(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts per category."""
    return assortment.customer_reach(Marketplace.from_parquet(spark, data_dir))


def approx_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate density curve of unit prices per category."""
    return assortment.price_density(Marketplace.from_parquet(spark, data_dir))


def state_lane_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight, wait time, delay and review score by seller state and customer state."""
    return delivery.state_lanes(Marketplace.from_parquet(spark, data_dir))


def order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail durations of payment, handling and transit per month."""
    return delivery.stage_durations(Marketplace.from_parquet(spark, data_dir))


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each seller's late orders to the seller or the carrier."""
    return delivery.late_causes(Marketplace.from_parquet(spark, data_dir))


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day and customer state."""
    return delivery.open_orders(Marketplace.from_parquet(spark, data_dir))


def delivery_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative delivery probability by elapsed days for each customer state."""
    return delivery.survival_curves(Marketplace.from_parquet(spark, data_dir))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of wait time per customer state."""
    return delivery.wait_percentiles(Marketplace.from_parquet(spark, data_dir))


def grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density curve of wait time for each review score."""
    return satisfaction.order_density(Marketplace.from_parquet(spark, data_dir))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores and review cost by days late."""
    return satisfaction.score_by_delay(Marketplace.from_parquet(spark, data_dir))


def repeat_purchase_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 180-day repeat purchase rate by the score of each customer's first order."""
    return satisfaction.repeat_purchases(Marketplace.from_parquet(spark, data_dir))


def review_length_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review comment counts and lengths by category and score."""
    return satisfaction.comment_lengths(Marketplace.from_parquet(spark, data_dir))


def review_words_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores for each word in the review comments."""
    return satisfaction.words_by_score(Marketplace.from_parquet(spark, data_dir))


def nearest_seller_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest seller zip prefix for each customer zip prefix."""
    return geography.nearest_seller(Marketplace.from_parquet(spark, data_dir))


def sellers_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sellers within 25 km of each customer zip prefix."""
    return geography.sellers_in_range(Marketplace.from_parquet(spark, data_dir))


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample points more than 50 km from the median position of their zip prefix."""
    return geography.find_outlier_points(Marketplace.from_parquet(spark, data_dir))


def zip_robust_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant centre (the geometric median) for each zip prefix."""
    return geography.robust_centres(Marketplace.from_parquet(spark, data_dir))


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys, duplicate IDs and invalid values in the input tables."""
    return quality.integrity_audit(Marketplace.from_parquet(spark, data_dir))


def order_training_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exclusions from the order feature table by reason, with their review scores."""
    return quality.feature_table_exclusions(Marketplace.from_parquet(spark, data_dir))


def order_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each order feature."""
    return quality.order_profile(Marketplace.from_parquet(spark, data_dir))


def order_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between the order features."""
    return quality.order_correlations(Marketplace.from_parquet(spark, data_dir))
