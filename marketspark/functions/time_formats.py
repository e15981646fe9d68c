"""Timestamp formats supported in exports: a date format followed by a time-of-day format."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

# Most common formats first. A single-letter token matches one or two digits, and [.S] matches
# optional fractional seconds.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "yyyyMMdd",
)
TIME_OF_DAY_FORMATS = (
    " HH:mm:ss",
    "THH:mm:ss",
    "",
    " H:mm:ss[.S]",
    "THH:mm:ss[.S]",
    "THH:mm:ss[.S]Z",
    " H:mm",
    "THH:mm",
)

_TOKEN_PATTERNS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"\d\d",
    "H": r"\d\d?",
    "mm": r"\d\d",
    "ss": r"\d\d",
    "[.S]": r"(\.\d+)?",
    ".": r"\.",
}


class TimeFormat(NamedTuple):
    date: str
    clock: str

    def read(self, text: Column) -> Column:
        """Parse as ``timestamp_ntz`` (microsecond precision); null unless the format matches exactly."""
        date_pattern, time_pattern = map(pattern_of, self)
        normalized = regexp_replace(
            text, rf"\A{date_pattern}", "${year}-${month}-${day}"
        )
        return when(
            text.rlike(rf"\A{date_pattern}{time_pattern}\z"),
            normalized.try_cast("timestamp_ntz"),
        )


def pattern_of(form: str) -> str:
    return re.sub(
        "|".join(map(re.escape, _TOKEN_PATTERNS)),
        lambda match: _TOKEN_PATTERNS[match[0]],
        form,
    )
