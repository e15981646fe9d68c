"""Entry points that run the streaming jobs as backfills over a directory of Parquet tables.

Each query replays its input as several micro-batches, waits for the job to process them, and
returns the result table. Checkpoints and tables are written to ``<output_dir>/<query name>``.
Rerunning with the same ``output_dir`` resumes the job.
"""

from pyspark.sql import DataFrame, SparkSession

from marketspark.functions.times import clock_time
from marketspark.sources.catalog import Marketplace
from marketspark.sources.csv_archive import restore_archive
from marketspark.sources.schemas import ANSWERED_AT, DELIVERED_AT, PURCHASED_AT
from marketspark.sources.workspace import job_folder
from marketspark.streaming import orders, reviews, sales
from marketspark.streaming.runtime import StreamJob, compute_files_per_batch

NUM_BATCHES = 3
_REVIEW_COLUMNS = ("review_id", "order_id", "review_score", ANSWERED_AT)


def stream_order_wait_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain wait times and delays for delivered orders from the order change feed."""
    market = Marketplace.from_parquet(spark, data_dir)
    job = StreamJob(spark, job_folder(spark, "stream_order_wait_time", output_dir))
    return orders.wait_times(
        job, job.replay("feed", market.order_feed(), NUM_BATCHES)
    ).final()


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of open orders that are past their estimated delivery date."""
    market = Marketplace.from_parquet(spark, data_dir)
    job = StreamJob(spark, job_folder(spark, "stream_overdue_orders", output_dir))
    return orders.overdue_orders(
        job, job.replay("feed", market.order_feed(), NUM_BATCHES)
    ).final()


def stream_hourly_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of deduplicated order changes per hour and status."""
    market = Marketplace.from_parquet(spark, data_dir)
    job = StreamJob(spark, job_folder(spark, "stream_hourly_order_status", output_dir))
    feed = market.order_feed("change_id", "changed_at", "received_at", "order_status")
    return orders.hourly_changes(job, job.replay("feed", feed, NUM_BATCHES)).final()


def stream_seller_review_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each seller's mean score, star rating shares and review cost as reviews arrive."""
    market = Marketplace.from_parquet(spark, data_dir)
    job = StreamJob(spark, job_folder(spark, "stream_seller_review_cost", output_dir))
    stream = job.replay(
        "reviews", market.reviews("order_id", "review_score"), NUM_BATCHES
    )
    return reviews.seller_review_cost(job, stream, market).final()


def stream_seller_review_cost_seeded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2023-09-01",
) -> DataFrame:
    """Seed seller review costs from historical reviews, then stream those from ``since`` onward."""
    market = Marketplace.from_parquet(spark, data_dir)
    job = StreamJob(
        spark, job_folder(spark, "stream_seller_review_cost_seeded", output_dir)
    )
    all_reviews = market.reviews("order_id", "review_score", ANSWERED_AT)
    is_recent = (all_reviews[ANSWERED_AT] >= clock_time(since)).eqNullSafe(True)
    stream = job.replay("reviews", all_reviews[is_recent], NUM_BATCHES)
    history = all_reviews[~is_recent]
    return reviews.seller_review_cost(job, stream, market, history=history).final()


def stream_seller_one_star_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each burst of one-star reviews that a seller receives."""
    market = Marketplace.from_parquet(spark, data_dir)
    job = StreamJob(
        spark, job_folder(spark, "stream_seller_one_star_bursts", output_dir)
    )
    stream = job.replay("reviews", market.reviews(*_REVIEW_COLUMNS), NUM_BATCHES)
    return reviews.one_star_bursts(job, stream, market).final()


def stream_category_weekly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain rolling seven-day order, unit and sales totals per category as orders arrive."""
    market = Marketplace.from_parquet(spark, data_dir)
    job = StreamJob(
        spark, job_folder(spark, "stream_category_weekly_sales", output_dir)
    )
    stream = job.replay("orders", market.orders("order_id", PURCHASED_AT), NUM_BATCHES)
    return sales.rolling_category_sales(job, stream, market).final()


def stream_csv_seller_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each order item CSV export exactly once and maintain sales volume per seller."""
    job = StreamJob(spark, job_folder(spark, "stream_csv_seller_sales", output_dir))
    dir_glob = restore_archive(spark, data_dir, f"{job.folder}/replay")
    files_per_batch = compute_files_per_batch(spark, f"{dir_glob}/*.csv", NUM_BATCHES)
    return sales.seller_sales_from_files(job, dir_glob, files_per_batch).final()
