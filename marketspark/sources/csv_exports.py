"""Expose folders of CSV exports as a catalog of named tables."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnotnull,
    lit,
    replace,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from marketspark.functions.parsing import infer_column_type, lossless_type, parse
from marketspark.functions.time_formats import TimeFormat
from marketspark.functions.values import alias_columns, total
from marketspark.operators.format_vote import infer_time_formats
from marketspark.sources.catalog import EXTENSIBLE_TABLES, Marketplace
from marketspark.sources.csv_files import SOURCE_FILE_COLUMN, CsvFiles
from marketspark.sources.csv_ranges import positional_column_names
from marketspark.sources.listing import FileListing, FileStats
from marketspark.sources.schemas import ALL_TABLES

# Substrings removed from a file name to derive its table name.
NAME_TOKENS = (".csv", "_dataset", "shop_")


class CsvExports(Mapping[str, DataFrame]):
    """Catalog of the non-empty ``*.csv`` files directly inside ``folders``, a path or glob pattern.

    ``exports[name]`` returns a table with inferred types, whether or not it has a declared schema,
    and ``manifest`` has one row per file. Declared timestamp columns must use the format
    ``yyyy-MM-dd HH:mm:ss``, unless ``infer_times`` enables per-column format inference.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: str,
        name_tokens: Sequence[str] = NAME_TOKENS,
        *,
        infer_times: bool = False,
    ):
        self.spark = spark
        self._listing = FileListing.directly_in(spark, folders, ".csv")
        self._name_tokens = name_tokens
        self._infer_times = infer_times
        self.manifest = self._listing.manifest(spark)
        self._volumes: dict[str, dict[str, FileStats]] = {}
        for name, *stats in (
            self.manifest.groupBy("name").agg(*FileStats.aggregates()).collect()
        ):
            self._volumes.setdefault(table_name(name, name_tokens), {})[name] = (
                FileStats(*stats)
            )
        self.files, self.time_formats = cache(self.files), cache(self.time_formats)

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._volumes))

    def __len__(self) -> int:
        return len(self._volumes)

    def __contains__(self, name: object) -> bool:
        return name in self._volumes

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        columns = self.files(name).columns
        raw_df = self._numbered_fields(name, columns)
        dtypes = raw_df.agg(*map(lossless_type, raw_df.columns)).first()
        exprs = [col(c).cast(dtype) for c, dtype in zip(raw_df.columns, dtypes)]
        return raw_df.select(*exprs).toDF(*columns)

    def files(self, name: str) -> CsvFiles:
        stats = self._volumes.get(name, {})
        return CsvFiles(
            self.spark, self._listing.only(stats), FileStats.of(stats.values())
        )

    def text(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read a table's ``columns`` with ``CsvFiles.text``. A table with no files is empty."""
        return self.files(name).text(columns)

    def time_formats(self, name: str) -> dict[str, TimeFormat]:
        """Infer the formats of a declared table's timestamp columns, if ``infer_times`` is set."""
        time_columns = [
            f.name for f in ALL_TABLES[name] if f.dataType == TimestampNTZType()
        ]
        should_infer = self._infer_times and time_columns
        return (
            infer_time_formats(self.text(name, time_columns), time_columns)
            if should_infer
            else {}
        )

    def marketplace(self, own_schema: bool = False) -> Marketplace:
        """Return the declared tables as a ``Marketplace``, to run plans directly on the exports.

        Invalid values become null. With ``own_schema``, sellers and products keep their undeclared
        columns, with inferred types.
        """

        def open_table(name: str) -> DataFrame:
            schema = ALL_TABLES[name]
            formats = self.time_formats(name)
            header_columns = (
                self.files(name).columns
                if own_schema and name in EXTENSIBLE_TABLES
                else []
            )
            columns = list(dict.fromkeys([*schema.names, *header_columns]))
            raw_df = self._numbered_fields(name, columns)
            declared_fields = zip(raw_df.columns, schema)
            exprs = [
                parse(c, f.dataType, formats.get(f.name)) for c, f in declared_fields
            ]
            if extra_columns := raw_df.columns[len(exprs) :]:
                type_exprs = [
                    when(F.count(c) > 0, lossless_type(c)) for c in extra_columns
                ]
                inferred_types = zip(extra_columns, raw_df.agg(*type_exprs).first())
                exprs += [col(c).cast(dtype or "string") for c, dtype in inferred_types]
            return raw_df.select(*exprs).toDF(*columns)

        return Marketplace(open_table, own_schema)

    def fingerprint(self) -> str:
        """Return a hash that changes when any file or read option changes."""
        visible_files = self.manifest.filter(~col("name").rlike("^[._]"))
        (checksum,) = visible_files.agg(
            bit_xor(xxhash64(*visible_files.columns))
        ).first()
        hash_inputs = checksum, self._listing.hidden, list(self), self._infer_times
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]

    def profile(self) -> DataFrame:
        """Return each table column's type (inferred from all values), row count and null count."""
        all_stats = [
            stats for table in self._volumes.values() for stats in table.values()
        ]
        files = CsvFiles(self.spark, self._listing, FileStats.of(all_stats))
        count = col("count")
        table = table_name_column(SOURCE_FILE_COLUMN, self._name_tokens).alias(
            "table_name"
        )
        column_stats = files.value_counts(table).groupBy("table_name", "column_name")
        column_stats = column_stats.agg(
            infer_column_type("value").alias("inferred_type"),
            total(when(col("place") == 0, count)).alias("n_begun"),
            total(when(isnotnull("value"), count)).alias("n_values"),
        )
        # Each record has exactly one field at position 0, so those counts sum to the row count.
        n_rows = F.sum("n_begun").over(Window.partitionBy("table_name"))
        count_columns = alias_columns(n_rows=n_rows, n_missing=n_rows - col("n_values"))
        return column_stats.select(
            "table_name", "column_name", "inferred_type", *count_columns
        )

    def _numbered_fields(self, name: str, columns: Sequence[str]) -> DataFrame:
        fields = positional_column_names(len(columns))
        return self.text(name, columns).toDF(*fields, "source").select(*fields)


def table_name(path: str, name_tokens: Sequence[str] = NAME_TOKENS) -> str:
    name = path.rsplit("/", 1)[-1]
    for token in name_tokens:
        name = name.replace(token, "")
    return name


def table_name_column(
    path_column: str, name_tokens: Sequence[str] = NAME_TOKENS
) -> Column:
    """Derive table names from a column of file paths, using the same rules as ``table_name``."""
    return reduce(replace, map(lit, name_tokens), substring_index(path_column, "/", -1))
