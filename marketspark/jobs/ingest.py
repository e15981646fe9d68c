"""Ingest CSV exports into typed input tables, in lenient or strict mode.

Each table is written under its own name in the output directory and fully overwritten on a rerun.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, struct, when
from pyspark.sql.types import NumericType, StringType, StructField, TimestampNTZType

from marketspark.functions.parsing import parse, cast_to_schema
from marketspark.functions.values import alias_columns
from marketspark.operators.joins import union_by_name
from marketspark.operators.statistics import summary_rows
from marketspark.session import run_concurrently
from marketspark.sources.catalog import Marketplace
from marketspark.sources.csv_exports import CsvExports
from marketspark.sources.csv_files import SOURCE_FILE_COLUMN
from marketspark.sources.schemas import MARKET_TABLES, ORDER_REVIEWS
from marketspark.sources.tables import Table

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    bad_values: DataFrame
    refused_tables: list[str]


def load_lenient(exports: CsvExports, output_dir: str) -> DataFrame:
    """Write every declared table with malformed values set to null; return a per-column report.

    The report has row, null and rejected-value counts, plus sums and time ranges for reconciliation
    with the source system. The exports are parsed only once, unless formats are inferred.
    """

    def load_table(name: str) -> DataFrame:
        schema = MARKET_TABLES[name]
        observation = Observation()
        count_exprs = [count(column).alias(column) for column in schema.names]
        raw_df = (
            exports.text(name, schema.names)
            .drop(SOURCE_FILE_COLUMN)
            .observe(observation, *count_exprs)
        )
        typed_df = cast_to_schema(raw_df, schema, exports.time_formats(name))
        stored_df = Table(exports.spark, f"{output_dir}/{name}").replace(typed_df)
        source_counts = observation.get
        reports = [
            _build_column_report(name, field, source_counts[field.name])
            for field in schema
        ]
        return summary_rows(stored_df, reports)

    return union_by_name(run_concurrently(exports.spark, load_table, MARKET_TABLES))


def load_strict(exports: CsvExports, output_dir: str) -> ValidationResult:
    """Write only the tables with no malformed values, and report the rejected tables.

    Malformed values are written to ``bad_values``, with counts per file and column. Rejected tables
    are not written, so any version from an earlier run is left unchanged.
    """
    spark = exports.spark
    bad_values = union_by_name(
        _find_bad_values(exports, name)
        for name in MARKET_TABLES
        if _get_fields_to_validate(name)
    )
    grouped = bad_values.groupBy(
        SOURCE_FILE_COLUMN, "column_name", "bad_value", "table_name"
    )
    report = Table(spark, f"{output_dir}/bad_values").replace(
        grouped.agg(count("*").alias("n_records"))
    )
    rejected_tables = sorted(report.agg(collect_set("table_name")).first()[0])
    if rejected_tables:
        log.warning("refused for unreadable values: %s", ", ".join(rejected_tables))

    def write_table(name: str) -> None:
        Table(spark, f"{output_dir}/{name}").replace(exports.marketplace().table(name))

    run_concurrently(
        spark,
        write_table,
        [name for name in MARKET_TABLES if name not in rejected_tables],
    )
    return ValidationResult(report, rejected_tables)


def load_reviews(exports: CsvExports, output_dir: str) -> DataFrame:
    """Write the typed reviews with a source file column, leaving comment text unchanged."""
    reviews = cast_to_schema(
        exports.text("order_reviews", ORDER_REVIEWS.names), ORDER_REVIEWS
    )
    table = Table(exports.spark, f"{output_dir}/sourced_reviews")
    return table.replace(reviews.select(SOURCE_FILE_COLUMN, *ORDER_REVIEWS.names))


def read_marketplace(spark: SparkSession, data_dir: str) -> Marketplace:
    """Read the ingested tables in ``data_dir`` as input for plans, reports and models."""
    return Marketplace(lambda name: Table(spark, f"{data_dir}/{name}").read())


def _build_column_report(
    table_name: str, field: StructField, n_source_values: int
) -> Column:
    value = col(field.name)
    null_literal = lit(None)
    is_numeric = isinstance(field.dataType, NumericType)
    is_timestamp = isinstance(field.dataType, TimestampNTZType)
    return struct(
        *alias_columns(
            table_name=lit(table_name),
            column_name=lit(field.name),
            n_rows=count("*"),
            n_null=count("*") - count(value),
            n_rejected=n_source_values - count(value),
            total=(
                F.sum(value.cast("double"))
                if is_numeric
                else null_literal.cast("double")
            ),
            first_time=(
                F.min(value) if is_timestamp else null_literal.cast("timestamp_ntz")
            ),
            last_time=(
                F.max(value) if is_timestamp else null_literal.cast("timestamp_ntz")
            ),
        )
    )


def _get_fields_to_validate(table_name: str) -> list[StructField]:
    return [
        field for field in MARKET_TABLES[table_name] if field.dataType != StringType()
    ]


def _find_bad_values(exports: CsvExports, table_name: str) -> DataFrame:
    fields = _get_fields_to_validate(table_name)
    column_names = [field.name for field in fields]
    parsed_values = [
        parse(f.name, f.dataType, exports.time_formats(table_name).get(f.name))
        for f in fields
    ]
    bad_value_exprs = {
        name: when(value.isNull(), col(name))
        for name, value in zip(column_names, parsed_values)
    }
    return (
        exports.text(table_name, column_names)
        .withColumns(bad_value_exprs)
        .unpivot(SOURCE_FILE_COLUMN, column_names, "column_name", "bad_value")
        .filter(col("bad_value").isNotNull())
        .withColumn("table_name", lit(table_name))
    )
