"""Money types and aggregation helpers shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(28,4)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of `amount` over rows matching `where`. Nulls and empty sums count as 0."""
    if where is not None:
        amount = when(where, null_to_zero(amount))
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
