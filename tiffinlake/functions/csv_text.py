"""Column expressions for parsing CSV lines with a variable number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quoted field is unterminated."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unquoted = regexp_replace(field, rf'^"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
