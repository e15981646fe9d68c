"""Restartable end-to-end job that builds the feature tables from CSV exports.

The output directory contains ``typed/<table>`` for every input, ``quarantine/<table>`` and
``unique/<table>`` for inputs with a unique key, and each feature table under its own name.
Every table is labelled with a fingerprint of the input files. Completed tables with a matching
label are reused, so a restart runs only the remaining steps and new exports trigger a full rebuild.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import NumericType

from marketspark.functions.values import total
from marketspark.operators.joins import null_safe_join, union_by_name
from marketspark.operators.statistics import summary_rows
from marketspark.plans import categories, orders, products, reviews, sellers
from marketspark.session import run_concurrently
from marketspark.sources.buckets import OrderBuckets
from marketspark.sources.catalog import Marketplace
from marketspark.sources.csv_exports import CsvExports
from marketspark.sources.schemas import MARKET_TABLES, UNIQUE_KEYS
from marketspark.sources.tables import Table

# The category table is not listed, as it is built from the stored product table.
_FEATURE_PLANS: dict[str, Callable[[Marketplace], DataFrame]] = {
    "order_training_distance": lambda market: orders.training(
        market, with_distance=True
    ),
    "seller_economics": sellers.economics,
    "product_economics": products.economics,
    "review_training": reviews.training,
}


def build_feature_tables(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Build all tables from the exports in ``input_path``, a directory or a glob pattern.

    Return control totals: the row count, non-null count and sum of every numeric feature column.
    """
    return FeatureBuild(CsvExports(spark, input_path), output_dir).run()


class FeatureBuild:
    """Job that validates the inputs and builds the feature tables.

    With ``in_buckets``, inputs are bucketed by order in ``by_order`` so the plans share one shuffle.
    """

    def __init__(self, exports: CsvExports, output_dir: str, in_buckets: bool = False):
        self._in_buckets = in_buckets
        self._spark = exports.spark
        self._raw = exports.marketplace()
        self._output_dir = output_dir
        self._fingerprint = exports.fingerprint()

    def run(self) -> DataFrame:
        input_dfs = run_concurrently(self._spark, self._validated, MARKET_TABLES)
        market = Marketplace.from_frames(**dict(zip(MARKET_TABLES, input_dfs)))
        if self._in_buckets:
            market = self._bucketed(market)

        def build_feature_table(name: str) -> DataFrame:
            return self._step(name, lambda: _FEATURE_PLANS[name](market))

        feature_dfs = run_concurrently(self._spark, build_feature_table, _FEATURE_PLANS)
        tables_by_name = dict(zip(_FEATURE_PLANS, feature_dfs))
        tables_by_name["category_summary"] = self._step(
            "category_summary",
            lambda: categories.summary(tables_by_name["product_economics"]),
        )
        return union_by_name(
            _compute_control_totals(name, df) for name, df in tables_by_name.items()
        )

    def _step(self, name: str, plan: Callable[[], DataFrame]) -> DataFrame:
        table = Table(self._spark, f"{self._output_dir}/{name}")
        if table.last_label() == self._fingerprint:
            return table.read()
        return table.replace(plan(), self._fingerprint)

    def _bucketed(self, market: Marketplace) -> Marketplace:
        buckets = OrderBuckets(self._spark, f"{self._output_dir}/by_order")
        if buckets.last_label() == self._fingerprint:
            return buckets.open(market)
        return buckets.store(market, label=self._fingerprint)

    def _validated(self, name: str) -> DataFrame:
        typed_df = self._step(f"typed/{name}", lambda: self._raw.table(name))
        key = UNIQUE_KEYS.get(name)
        if key is None:
            return typed_df
        quarantined_keys = self._step(
            f"quarantine/{name}", lambda: _find_key_conflicts(typed_df, key)
        ).select(key)
        valid_df = null_safe_join(typed_df, quarantined_keys, [key], "left_anti")
        return self._step(f"unique/{name}", valid_df.distinct)


def _find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows whose key is null or shared with a different row."""
    distinct_df = df.distinct()
    key_counts = distinct_df.groupBy(key).agg(count("*").alias("n_versions"))
    invalid_keys = key_counts.filter(col(key).isNull() | (col("n_versions") > 1))
    return null_safe_join(distinct_df, invalid_keys, [key], "left_semi")


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    totals = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            count(field.name).alias("n_values"),
            total(col(field.name).cast("double")).alias("total"),
        )
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    return summary_rows(df, totals)
