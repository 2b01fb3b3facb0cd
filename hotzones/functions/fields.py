"""CSV line splitting and field parsers that return null instead of raising on malformed input.

Spark's built-in casts also accept values such as `1.5f`, `NaN` or a bare year, so each parser
first validates its input against a regex.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    when,
)


class TimeFormat(NamedTuple):
    """A Spark datetime pattern and a regex that matches strings in that format."""

    pattern: str
    shape: str


ISO_TIME = TimeFormat(
    "yyyy-MM-dd HH:mm:ss", r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
)
MONTH_FIRST_TIME = TimeFormat(
    "M/d/yyyy H:mm:ss", r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d:\d\d\z"
)
ANY_TIME = (ISO_TIME, MONTH_FIRST_TIME)

_LEADING_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Match a field and its trailing comma. As in RFC 4180, quotes inside a quoted field are escaped
# by doubling and backslashes are literal. Improperly quoted fields are kept verbatim.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"({_QUOTED}|[^,]*+),"


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Split a line into its first `num_fields` fields, plus one element if any input remains."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    return when(
        line.contains('"'), F.slice(quote_aware_fields, 1, num_fields + 1)
    ).otherwise(split(line, ",", num_fields + 1))


def unquote_field(field: Column) -> Column:
    """Unquote a field returned by `split_csv_fields`. Empty fields become null."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(number) < float("inf")


def parse_time(text: Column, formats: Sequence[TimeFormat] = (ISO_TIME,)) -> Column:
    """Parse a valid UTC timestamp in any of the given `formats`."""
    return coalesce(
        *[
            when(text.rlike(fmt.shape), _parse_utc_timestamp(text, fmt))
            for fmt in formats
        ]
    )


def _parse_utc_timestamp(text: Column, fmt: TimeFormat) -> Column:
    if fmt == ISO_TIME:
        # For this format, casting is three times as fast as parsing with a datetime pattern.
        since_epoch = text.try_cast("timestamp_ntz") - expr(
            "TIMESTAMP_NTZ '1970-01-01'"
        )
        return timestamp_seconds(since_epoch.cast("bigint"))
    return try_to_timestamp(concat(text, lit("Z")), lit(f"{fmt.pattern}X"))


def parse_leading_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date at the start of a string, ignoring any time component."""
    return when(text.rlike(_LEADING_DATE), substring(text, 1, 10).try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    value = when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double")
    return nullif(nullif(value, lit(float("inf"))), lit(float("-inf")))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal number as an integer of up to ten digits, rounding half away from zero.

    Rounding uses the exact decimal value, not its nearest double. The double is only used to
    guard the decimal cast against extreme exponents.
    """
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 0.1, "0").when(magnitude < 1e11, text)
    return when(text.rlike(_DECIMAL_NUMBER), bounded_text.try_cast("decimal(10,0)"))
