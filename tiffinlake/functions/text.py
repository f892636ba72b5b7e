"""Strict parsers for string columns. Invalid values become null instead of raising an error.

Spark's casts are too lenient on their own (`2024` is a valid timestamp), so the format is validated first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, nullif, trim, when

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
_INTEGER_PATTERN = r"[+-]?\d+"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"^ *{pattern} *\z"), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and offset. The offset defaults to UTC."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp")


def parse_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number as `data_type`, rounding half away from zero. Return null on overflow."""
    # The cast is strict enough on its own, and twice as fast without a regex check. Skip empty strings,
    # which it is slow to reject, and extreme negative exponents, which would take minutes to evaluate.
    has_extreme_exponent = (text.contains("e-") | text.contains("E-")) & text.rlike(
        r"[eE]-0*[1-9]\d{3}"
    )
    return when((text != "") & ~has_extreme_exponent, text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def with_pushdown_barrier(parsed: Column) -> Column:
    """Return the value unchanged, but block predicate pushdown so downstream filters don't parse it again.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot push a filter
    on a generator's output, so this wraps the value in a single-row generator.
    """
    return explode(array(parsed))
