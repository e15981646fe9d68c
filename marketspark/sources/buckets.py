"""Orders, items and reviews bucketed by ``order_id``, so that plans join them without a shuffle.

Every feature table joins these three on ``order_id``. Bucketing shuffles each table once, at write
time, and every later plan can use a bucketed join.

A bucket cannot be split, so one very large order would cause a straggler task. Such skewed orders
are stored and processed separately, with joins that can be split across tasks.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketspark.operators.joins import null_safe_join, union_by_name
from marketspark.session import run_concurrently, create_small_dataframe
from marketspark.sources.catalog import Marketplace
from marketspark.sources.files import HadoopFileSystem, escape_glob
from marketspark.sources.tables import Table
from marketspark.sources.workspace import temporary_table

ORDER_TABLES = ("orders", "order_items", "order_reviews")
_ROWS_PER_BUCKET = 8_000_000
_LAYOUT_SCHEMA = (
    "version string, n_buckets int, has_crowds boolean, columns array<string>"
)


class OrderBuckets:
    """Bucketed tables in ``folder``. A new version is visible only once all three are written."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._layout = Table(spark, f"{folder}/layout")

    def last_label(self) -> str | None:
        return self._layout.last_label()

    def store(
        self,
        market: Marketplace,
        n_buckets: int | None = None,
        *,
        label: str | None = None,
        min_skew_rows: int = 100_000,
    ) -> Marketplace:
        """Overwrite the stored tables with those of ``market`` and return ``open(market)``.

        Each bucket is one file, sorted by ``order_id`` and read by one task. By default it holds
        at most a few million rows. A key, including null, is skewed if it has at least
        ``min_skew_rows`` rows and exceeds a quarter of the average bucket size, so there are fewer
        than ``4 * n_buckets`` skewed keys.
        """
        order_ids = union_by_name(
            market.table(name, "order_id") for name in ORDER_TABLES
        )
        n_rows = order_ids.count()
        cores = self._spark.sparkContext.defaultParallelism
        n_buckets = n_buckets or max(ceil(n_rows / _ROWS_PER_BUCKET), cores)
        skew_threshold = max(n_rows / n_buckets / 4, min_skew_rows - 1)
        version = uuid.uuid4().hex

        def write_table(name: str) -> None:
            df = market.table(name)
            regular_df, skewed_df = (
                null_safe_join(df, broadcast(skewed_keys), ["order_id"], how)
                for how in ("left_anti", "left_semi")
            )
            _write_buckets(regular_df, self._path(version, "buckets", name), n_buckets)
            if has_skew:
                skewed_df.write.parquet(self._path(version, "crowded", name))

        with temporary_table(
            order_ids.groupBy("order_id").count().filter(f"count > {skew_threshold}")
        ) as skewed_keys:
            has_skew = not skewed_keys.isEmpty()
            run_concurrently(self._spark, write_table, ORDER_TABLES)
        schemas = [market.table(name).schema.toDDL() for name in ORDER_TABLES]
        layout = create_small_dataframe(
            self._spark, _LAYOUT_SCHEMA, [(version, n_buckets, has_skew, schemas)]
        )
        self._layout.replace(layout, label)
        return self.open(market)

    def open(self, market: Marketplace) -> Marketplace:
        """Return ``market`` with the stored orders, items and reviews. Works across sessions."""
        version, n_buckets, has_skew, schemas = self._layout.read().first()
        bucketed_tables = {
            name: _read_buckets(
                self._spark, self._path(version, "buckets", name), ddl, n_buckets
            )
            for name, ddl in zip(ORDER_TABLES, schemas)
        }
        skewed_tables = {
            name: self._spark.read.parquet(
                escape_glob(self._path(version, "crowded", name))
            )
            for name in ORDER_TABLES
            if has_skew
        }
        return market.in_buckets(bucketed_tables, skewed_tables)

    def _path(self, version: str, subfolder: str, table: str) -> str:
        return HadoopFileSystem(self._spark, self._folder).absolute(
            f"{self._folder}/{version}/{subfolder}/{table}"
        )


def _write_buckets(df: DataFrame, path: str, n_buckets: int) -> None:
    writer = df.repartition(n_buckets, "order_id").write.bucketBy(n_buckets, "order_id")
    with _temporary_catalog_table(df.sparkSession) as name:
        writer.sortBy("order_id").saveAsTable(name, "parquet", path=path)


def _read_buckets(
    spark: SparkSession, path: str, schema: str, n_buckets: int
) -> DataFrame:
    bucket_spec = (
        f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {n_buckets} BUCKETS"
    )
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION ?",
            [path],
        )
        return spark.table(name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    name = f"marketspark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
