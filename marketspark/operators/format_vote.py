"""Infer the date and time formats of string columns from all of their values.

Using only the first value would be sensitive to outliers and could not distinguish day from month.
Instead, values are counted by date and time-of-day pattern, which reduces any table to a few
thousand rows. Each row then counts towards every format that can parse it.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    length,
    posexplode,
    regexp_extract,
    substr,
    translate,
    when,
)

from marketspark.functions.time_formats import (
    TIME_OF_DAY_FORMATS,
    DATE_FORMATS,
    TimeFormat,
    pattern_of,
)
from marketspark.functions.values import alias_columns, total


def infer_time_formats(df: DataFrame, columns: Sequence[str]) -> dict[str, TimeFormat]:
    """Return the most frequent date and time-of-day formats for each column.

    Ties go to the more conventional format. Columns with no parseable date are omitted.
    """
    date = regexp_extract("value", r"\A[\d./-]*", 0)
    time_pattern = translate(substr("value", length(date) + 1), "123456789", "0" * 9)
    values = df.select(posexplode(array(*columns)).alias("column", "value"))
    value_counts = values.groupBy(
        "column", *alias_columns(date=date, clock=time_pattern)
    ).count()

    # Don't filter on these: predicate pushdown would try every format on every unaggregated value.
    date_matches = [
        isnotnull(TimeFormat(fmt, "").read(col("date"))) for fmt in DATE_FORMATS
    ]
    masked = value_counts.withColumn(
        "clock", when(reduce(operator.or_, date_matches), col("clock"))
    )
    time_matches = [
        col("clock").rlike(rf"\A{pattern_of(fmt)}\z") for fmt in TIME_OF_DAY_FORMATS
    ]
    results = (
        masked.groupBy("column")
        .agg(_count_format_matches(date_matches), _count_format_matches(time_matches))
        .collect()
    )
    return {
        columns[index]: TimeFormat(
            _most_common_format(DATE_FORMATS, date_counts),
            _most_common_format(TIME_OF_DAY_FORMATS, time_counts),
        )
        for index, date_counts, time_counts in results
        if any(date_counts)
    }


def _count_format_matches(conditions: Sequence[Column]) -> Column:
    return array(*[total(when(condition, col("count"))) for condition in conditions])


def _most_common_format(formats: Sequence[str], counts: list[int]) -> str:
    return formats[counts.index(max(counts))]
