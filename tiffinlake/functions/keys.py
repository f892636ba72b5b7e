"""Deterministic keys derived from row content, so they are stable across reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, date_format, lit, md5

KEY_SEPARATOR = "|"
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def hash_key(*parts: Column | str) -> Column:
    """Return the MD5 hex digest of the parts joined by '|'. Null parts are skipped along with their separator."""
    return md5(concat_ws(KEY_SEPARATOR, *parts))


def key_text(value: Column) -> Column:
    """Cast a key part to string, replacing null with an empty string so it keeps its position in the key."""
    return coalesce(value.cast("string"), lit(""))


def format_key_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a key part, always with six fractional digits."""
    return date_format(timestamp, KEY_TIME_FORMAT)
