"""Query entry points for the batch jobs, reading from a directory of Parquet input tables.

The CSV jobs first restore the exports archived in the ``csv_records`` table to files. Each job
writes its tables to ``<output_dir>/<query name>``, or to the shared directory by default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketspark.jobs import ingest, order_feed
from marketspark.jobs.feature_build import build_feature_tables
from marketspark.sources.catalog import Marketplace
from marketspark.sources.csv_archive import (
    archive_checksum,
    restore_archive,
    restore_files,
)
from marketspark.sources.csv_exports import NAME_TOKENS, CsvExports
from marketspark.sources.tables import publish
from marketspark.sources.workspace import job_folder, result_folder


def csv_catalog(
    spark: SparkSession, data_dir: str, name_tokens: Sequence[str] = NAME_TOKENS
) -> DataFrame:
    """Profile the inferred type and missing values of every column in the CSV exports."""
    return CsvExports(spark, restore_archive(spark, data_dir), name_tokens).profile()


def typed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV exports as typed tables and count the values that failed to parse."""
    exports = CsvExports(spark, restore_archive(spark, data_dir))
    job_dir = result_folder(spark, "typed_ingest", data_dir, output_dir)
    return ingest.load_lenient(exports, job_dir)


def typed_ingest_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exported tables that parse cleanly and return the invalid values from the rest."""
    exports = CsvExports(spark, restore_archive(spark, data_dir))
    job_dir = result_folder(spark, "typed_ingest_strict", data_dir, output_dir)
    return ingest.load_strict(exports, job_dir).bad_values


def typed_ingest_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exported reviews as a typed table with their comments intact."""
    exports = CsvExports(spark, restore_archive(spark, data_dir, table="order_reviews"))
    job_dir = result_folder(spark, "typed_ingest_reviews", data_dir, output_dir)
    return ingest.load_reviews(exports, job_dir)


def feature_tables_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write all feature tables from the CSV exports, and return their control totals.

    A rerun with the same ``output_dir`` reuses completed outputs unless the archive has changed.
    """
    job_dir = job_folder(spark, "feature_tables_from_csv", output_dir)
    records_df = Marketplace.from_parquet(spark, data_dir).table("csv_records")
    exports = restore_files(
        records_df, f"{job_dir}/exports-{archive_checksum(records_df)}"
    )
    return build_feature_tables(spark, exports, job_dir)


def order_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Write the orders table, then upsert the change feed into it in arrival order."""
    market = Marketplace.from_parquet(spark, data_dir)
    store = order_feed.OrderStore(
        spark, job_folder(spark, "order_feed_upsert", output_dir)
    )
    store.start_from(market.orders())
    for batch_df in order_feed.split_by_arrival_time(market.order_feed(), batches):
        store.merge(batch_df)
    return store.read()


def seller_economics_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seller economics table, then refresh the sellers affected by the change feed."""
    market = Marketplace.from_parquet(spark, data_dir)
    store = order_feed.SellerStore(
        spark, job_folder(spark, "seller_economics_refresh", output_dir)
    )
    store.start_from(market)
    feed_df = market.order_feed()
    store.refresh(
        market.replacing(orders=order_feed.upsert_orders(market.orders(), feed_df)),
        feed_df,
    )
    return store.read()


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the time intervals that each order spent in each status."""
    market = Marketplace.from_parquet(spark, data_dir)
    feed_df = market.order_feed("order_id", "changed_at", "change_id", "order_status")
    return publish(
        order_feed.build_status_history(feed_df),
        "order_status_history",
        data_dir,
        output_dir,
    )
