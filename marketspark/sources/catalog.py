"""Catalog of a marketplace's input tables, accessed by name and cast to their declared types."""

from collections.abc import Callable, Mapping
from functools import cache, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marketspark.functions.values import quoted
from marketspark.operators.joins import lookup_join, union_by_name
from marketspark.sources.schemas import ALL_TABLES

# Tables whose storage name differs from their catalog name.
STORED_NAMES = {"orders": "market_orders"}
# Tables whose undeclared columns can be passed through to the feature tables.
EXTENSIBLE_TABLES = ("products", "sellers")


class MissingInputError(LookupError):
    """Raised when a plan requires a table or column that is missing from the input."""


class Marketplace:
    """A lazy catalog that opens each table on first access.

    Plans select the columns they need, as in ``market.orders("order_id", "order_status")``, and get
    all declared columns by default. A missing column raises an error instead of being filled with
    nulls. NaN is normalized to null here, so that plans do not have to handle both.

    Columns are cast to their declared types. With ``own_schema``, integer ids and 64-bit counts
    keep their stored types, and undeclared product and seller columns are passed through.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], own_schema: bool = False
    ):
        self._open_table = cache(open_table)
        self._own_schema = own_schema
        self._is_bucketed = False
        self._parts: list[Self] = []

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, own_schema: bool = False
    ) -> Self:
        """Create a catalog from ``<folder>/<name>.parquet`` files or directories."""

        def open_table(name: str) -> DataFrame:
            path = f"{folder}/{STORED_NAMES.get(name, name)}.parquet"
            df = spark.read.parquet(path)
            # Override the read schema: a cast would shift timestamps to the session time zone.
            ntz_fields = {
                f.name: f for f in ALL_TABLES[name] if f.dataType == TimestampNTZType()
            }
            ltz_columns = ntz_fields.keys() & {
                c for c, dtype in df.dtypes if dtype == "timestamp"
            }
            fields = [
                ntz_fields[f.name] if f.name in ltz_columns else f for f in df.schema
            ]
            return (
                spark.read.schema(StructType(fields)).parquet(path)
                if ltz_columns
                else df
            )

        return cls(open_table, own_schema)

    @classmethod
    def from_frames(cls, own_schema: bool = False, **frames: DataFrame) -> Self:
        """Create a catalog from DataFrames. Only the tables that your plans read are required."""

        def open_table(name: str) -> DataFrame:
            if name not in frames:
                raise MissingInputError(f"table {name} was not given")
            return frames[name]

        return cls(open_table, own_schema)

    def replacing(self, **frames: DataFrame) -> Self:
        """Return a copy with the given tables replaced, for updates and what-if analysis."""

        def open_table(name: str) -> DataFrame:
            return frames[name] if name in frames else self._open_table(name)

        return type(self)(open_table, self._own_schema)

    def in_buckets(
        self, regular: Mapping[str, DataFrame], skewed: Mapping[str, DataFrame]
    ) -> Self:
        """Return a copy with tables bucketed by order, keeping any ``skewed`` orders separate."""
        bucketed = self.replacing(**regular)
        bucketed._is_bucketed = True
        if not skewed:
            return bucketed
        combined = self.replacing(
            **{name: df.union(skewed[name]) for name, df in regular.items()}
        )
        combined._parts = [bucketed, self.replacing(**skewed)]
        return combined

    def per_order(self, plan: Callable[[Self], DataFrame]) -> DataFrame:
        """Run ``plan`` separately on regular and any skewed orders, and union the results.

        The plan must process each order independently of the others.
        """
        return union_by_name(map(plan, self._parts or [self]))

    def join_on_order(
        self, df: DataFrame, *facts: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to tables with one row per order. ``how`` must be "inner" or "left".

        Bucketed tables are co-partitioned and have no skewed keys, so they are joined directly.
        Other tables use ``lookup_join``.
        """

        def join_all(tables: tuple[DataFrame, ...], join_type: str) -> DataFrame:
            return reduce(
                lambda left, right: left.join(right, "order_id", join_type), tables
            )

        if self._is_bucketed:
            return join_all((df, *facts), how)
        return lookup_join(
            df, join_all(facts, "full" if how == "left" else how), "order_id", how
        )

    def table(self, name: str, *columns: str, undeclared: bool = False) -> DataFrame:
        """Return a table, with its extra columns if both ``undeclared`` and ``own_schema`` are set."""
        schema = ALL_TABLES[name]
        df = self._open_table(name)
        required = columns or schema.names
        missing = [column for column in required if column not in df.columns]
        if missing:
            raise MissingInputError(f"table {name} has no column {', '.join(missing)}")
        if not self._own_schema:
            return df.selectExpr(
                *[_cast_to_declared_type(schema[column]) for column in required]
            )
        extra_columns = [
            quoted(c) for c in df.columns if undeclared and c not in schema.names
        ]
        return df.selectExpr(
            *[_cast_preserving_integer_type(schema[c], df.schema[c]) for c in required],
            *extra_columns,
        )

    def orders(self, *columns: str) -> DataFrame:
        return self.table("orders", *columns)

    def items(self, *columns: str) -> DataFrame:
        return self.table("order_items", *columns)

    def reviews(self, *columns: str) -> DataFrame:
        return self.table("order_reviews", *columns)

    def customers(self, *columns: str) -> DataFrame:
        return self.table("customers", *columns)

    def sellers(self, *columns: str) -> DataFrame:
        return self.table("sellers", *columns)

    def geolocation(self, *columns: str) -> DataFrame:
        return self.table("geolocation", *columns)

    def products(self, *columns: str) -> DataFrame:
        return self.table("products", *columns)

    def translations(self, *columns: str) -> DataFrame:
        return self.table("product_category_name_translation", *columns)

    def followups(self, *columns: str) -> DataFrame:
        return self.table("review_followups", *columns)

    def order_feed(self, *columns: str) -> DataFrame:
        return self.table("order_feed", *columns)


def _cast_to_declared_type(field: StructField) -> str:
    expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
    if field.dataType == DoubleType():
        expr = f"nanvl({expr}, NULL)"
    return f"{expr} AS {field.name}"


def _cast_preserving_integer_type(declared: StructField, stored: StructField) -> str:
    may_be_integer = declared.name.endswith("_id") or isinstance(
        declared.dataType, IntegralType
    )
    is_integer = may_be_integer and isinstance(stored.dataType, IntegralType)
    return _cast_to_declared_type(stored if is_integer else declared)
