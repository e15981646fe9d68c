"""Duration and calendar expressions for ``timestamp_ntz`` columns.

All expressions are independent of the session time zone. They avoid ``timestamp_diff`` and
``date_trunc``, which convert to zoned timestamps first and so shift times in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, month, rint, trunc, year

from marketspark.functions.values import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
DAYS_PER_BILLING_MONTH = 30


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return seconds from ``start`` to ``end``, to the microsecond; null if either is null."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def billing_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 30-day months from ``start`` to ``end``, rounded half to even."""
    return rint(days_between(start, end) / DAYS_PER_BILLING_MONTH)


def clock_time(value: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal.

    Plain ``lit`` would interpret a ``datetime`` in the system time zone.
    """
    return lit(str(value)).cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the epoch, for summing or bucketing."""
    return seconds_between(clock_time("1970-01-01"), timestamp)


def days_interval(n_days: int | Column) -> Column:
    """Return an interval of ``n_days`` 24-hour days."""
    return make_dt_interval(lit(n_days))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return a calendar month index that is consecutive across years."""
    return year(timestamp) * 12 + month(timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
