"""Parse string columns into typed values. Malformed values become null instead of raising.

These expressions are applied to every column of every export, so they are written as SQL strings,
which take one JVM call per expression instead of one per operator.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from marketspark.functions.time_formats import TimeFormat

# Null markers written by spreadsheets, databases and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts trim whitespace and accept "1d" or "2023-1-2", so validate the format first.
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def null_if_missing(column: str) -> Column:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"if({column} IN ({markers}), NULL, {column})")


def parse(
    column: str, data_type: DataType, time_format: TimeFormat | None = None
) -> Column:
    """Parse a string column as one of the types used in the input schemas.

    Timestamps must be valid and match ``time_format`` (default ``yyyy-MM-dd HH:mm:ss``). Doubles
    must be finite decimal numbers, with an optional exponent. Integers must also be whole and fit
    the target type: "4.0" and "004" both parse as 4.
    """
    match data_type:
        case StringType():
            return col(column)
        case TimestampNTZType():
            return (
                time_format.read(col(column))
                if time_format
                else expr(_parse_timestamp_sql(column))
            )
        case DoubleType():
            return expr(_parse_double_sql(column))
        case IntegralType():
            return expr(_parse_integer_sql(column, data_type.simpleString()))
    raise TypeError(f"cannot read text as {data_type.simpleString()}")


def cast_to_schema(
    raw_df: DataFrame,
    schema: StructType,
    time_formats: Mapping[str, TimeFormat] | None = None,
) -> DataFrame:
    """Parse each column in ``schema`` as its declared type. Other columns pass through."""
    get_format = (time_formats or {}).get
    return raw_df.withColumns(
        {f.name: parse(f.name, f.dataType, get_format(f.name)) for f in schema}
    )


def infer_column_type(column: str) -> Column:
    """Return an aggregate that infers the narrowest type: "integer", "double" or "string".

    A column with no non-null values is assumed to be a measure and defaults to "double".
    """
    max_type_rank = f"""max(CASE WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN 0
                          WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' THEN 1
                          WHEN {column} IS NOT NULL THEN 2 END)"""
    return expr(
        f"CASE {max_type_rank} WHEN 0 THEN 'integer' WHEN 2 THEN 'string' ELSE 'double' END"
    )


def lossless_type(column: str) -> Column:
    """Return an aggregate mapping ``infer_column_type`` to a Spark type that fits every integer."""
    inferred_type = infer_column_type(column)
    spark_type = when(inferred_type != "integer", inferred_type)
    for candidate in ("bigint", "decimal(38, 0)"):
        all_values_fit = count(col(column).try_cast(candidate)) == count(column)
        spark_type = spark_type.when(all_values_fit, candidate)
    return spark_type.otherwise("string")


def _parse_timestamp_sql(column: str) -> str:
    return f"if({column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"


def _parse_double_sql(column: str) -> str:
    double_sql = f"try_cast({column} AS double)"
    return f"if({column} RLIKE r'{_DECIMAL_PATTERN}' AND abs({double_sql}) < double('inf'), {double_sql}, NULL)"


def _parse_integer_sql(column: str, sql_type: str) -> str:
    # The decimal cast preserves all 19 digits of a bigint; the double cast detects fractions too
    # small for the decimal's scale.
    decimal_sql = f"try_cast({column} AS decimal(38, 19))"
    is_whole = f"{_parse_double_sql(column)} % 1 = 0 AND {decimal_sql} % 1 = 0"
    return f"""CASE WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({column} AS {sql_type})
                    WHEN {is_whole} THEN try_cast({decimal_sql} AS {sql_type}) END"""
