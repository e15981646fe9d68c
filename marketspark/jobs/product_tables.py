"""Build the product and category tables from a Parquet export with a custom schema."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.plans import categories, products
from marketspark.sources.catalog import Marketplace
from marketspark.sources.tables import Table


def build_product_tables(
    spark: SparkSession, export_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite ``product_economics`` and ``category_summary``, and return a per-column report.

    Integer ids and 64-bit counts keep their source types. Extra product columns pass through to
    ``product_economics``, and the numeric ones are averaged in ``category_summary``.
    """
    market = Marketplace.from_parquet(spark, export_dir, own_schema=True)
    economics = Table(spark, f"{output_dir}/product_economics").replace(
        products.economics(market)
    )
    summary = Table(spark, f"{output_dir}/category_summary").replace(
        categories.summary(economics)
    )
    return categories.column_report(economics, summary)
