"""Build the seller table from CSV exports with custom timestamp formats and seller columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketspark.plans import sellers
from marketspark.session import run_concurrently
from marketspark.sources.csv_exports import NAME_TOKENS, CsvExports
from marketspark.sources.tables import Table

INPUT_TABLES = ("sellers", "orders", "order_items", "order_reviews")


def build_seller_table(
    spark: SparkSession,
    input_dirs: str,
    output_dir: str,
    name_tokens: Sequence[str] = NAME_TOKENS,
) -> DataFrame:
    """Overwrite the ``seller_economics`` table from the exports in ``input_dirs`` and return it.

    The format of each timestamp column is inferred from its values. Extra seller columns come
    after the location columns and, like them, distinguish multiple listings of the same seller.
    """
    market = CsvExports(spark, input_dirs, name_tokens, infer_times=True).marketplace(
        own_schema=True
    )
    # Loading a table infers its formats and types. These scans are independent, so run them in parallel.
    run_concurrently(spark, market.table, INPUT_TABLES)
    return Table(spark, f"{output_dir}/seller_economics").replace(
        sellers.economics(market)
    )
