"""Streaming sales aggregates over incoming orders and order item files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub, explode, lit, sequence, to_date

from marketspark.functions.parsing import cast_to_schema
from marketspark.functions.values import alias_columns, total
from marketspark.operators.joins import union_by_name
from marketspark.plans import products
from marketspark.session import create_small_dataframe
from marketspark.sources.catalog import Marketplace
from marketspark.sources.csv_exports import NAME_TOKENS, table_name
from marketspark.sources.csv_files import CsvFiles
from marketspark.sources.files import escape_glob
from marketspark.sources.listing import FileListing, FileStats
from marketspark.sources.schemas import ORDER_ITEMS, PURCHASED_AT
from marketspark.sources.workspace import ScratchTables
from marketspark.streaming.runtime import LiveTable, MicroBatchRelay, StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SHIPMENTS_SCHEMA = "seller_id string, order_id string, quantity bigint, sales double"
_SELLER_SALES_SCHEMA = (
    "seller_id string, n_orders bigint, quantity bigint, sales double"
)


def rolling_category_sales(
    job: StreamJob, order_stream: DataFrame, market: Marketplace, window_days: int = 7
) -> LiveTable:
    """Sum orders, units and sales per category in ``window_days`` windows starting each midnight.

    Each order arrives once and has one fixed row per category, so the row count is the order count.
    """
    items_df = products.with_category(
        market, market.items("order_id", "product_id", "price")
    )
    agg_exprs = alias_columns(quantity=count("*"), sales=F.sum("price"))
    baskets_df = job.seed(
        "baskets", items_df.groupBy("order_id", "category").agg(*agg_exprs)
    )
    table = job.keyed_table("category_sales", ["window_start", "category"])
    window_starts = explode(sequence(date_sub("day", window_days - 1), "day"))

    def accumulate_batch(batch_df: DataFrame, label: str) -> None:
        daily_df = (
            batch_df.withColumn("n_orders", lit(1))
            .groupBy("day", "category")
            .agg(*_build_sum_exprs())
        )
        increments_df = (
            daily_df.withColumn("window_start", window_starts)
            .groupBy(*table.key)
            .agg(*_build_sum_exprs())
        )
        with ScratchTables(job.spark) as scratch:
            # The table has one row per day and category, regardless of order volume.
            table.accumulate(scratch.table(increments_df), _build_sum_exprs(), label)

    order_dates_df = order_stream.select(
        "order_id", to_date(PURCHASED_AT).alias("day")
    ).dropna()
    return LiveTable(
        job.start(
            order_dates_df.join(baskets_df, "order_id"), "append", accumulate_batch
        ),
        table.read,
    )


def seller_sales_from_files(
    job: StreamJob,
    folders: str,
    files_per_batch: int,
    name_tokens: Sequence[str] = NAME_TOKENS,
) -> LiveTable:
    """Ingest the order item exports that land in ``folders`` and maintain sales totals per seller.

    Columns are resolved from each file's header, which the CSV streaming source cannot do. The
    stream therefore only lists new files, and each micro-batch reads them and appends the typed
    rows to the ``order_items`` table. A downstream query maintains the totals and deduplicates
    orders before counting them, since an order may span several files.
    """
    spark = job.spark
    relay = MicroBatchRelay(job, "totals", _SHIPMENTS_SCHEMA)
    sales_table = relay.job.keyed_table("seller_sales", ["seller_id"])
    if not sales_table.exists():
        sales_table.replace(create_small_dataframe(spark, _SELLER_SALES_SCHEMA, []))

    def ingest_shipments(
        listing_df: DataFrame, label: str, _: ScratchTables
    ) -> DataFrame:
        # Safe to collect: a batch lists at most files_per_batch files.
        item_files = [
            f
            for f in listing_df.collect()
            if table_name(f.path, name_tokens) == "order_items"
        ]
        file_stats = FileStats.of((1, file.length, file.length) for file in item_files)
        csv_files = CsvFiles(
            spark,
            FileListing([escape_glob(file.path) for file in item_files]),
            file_stats,
        )
        typed_df = cast_to_schema(csv_files.text(ORDER_ITEMS.names), ORDER_ITEMS)
        items_df = (
            job.table("order_items")
            .append(typed_df, label)
            .dropna(subset=["seller_id"])
        )
        agg_exprs = alias_columns(quantity=count("order_id"), sales=F.sum("price"))
        return items_df.groupBy("seller_id", "order_id").agg(*agg_exprs)

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # By default, Spark would ignore a new file whose modification time is over a week old.
    file_reader = reader.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d"
    )
    file_stream = file_reader.load(f"{folders}/*.csv").select("path", "length")

    distinct_orders_df = (
        relay.stream.select("seller_id", "order_id").dropna().dropDuplicates()
    )
    increments_df = union_by_name(
        [distinct_orders_df.withColumn("n_orders", lit(1)), relay.stream]
    )
    totals = relay.job.maintain(
        "seller_sales",
        sales_table.key,
        increments_df.groupBy("seller_id").agg(*_build_sum_exprs()),
    )
    return relay.feed(totals, file_stream, ingest_shipments)


def _build_sum_exprs() -> list[Column]:
    return [total(name).alias(name) for name in ("n_orders", "quantity", "sales")]
