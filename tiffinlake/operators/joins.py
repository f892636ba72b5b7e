"""Many-to-one lookup joins for fact tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a `lookup` table that has one row per key and may grow too large to broadcast.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions. Both optimizations require the table to be read directly from a shuffle, which is not the
    case after an aggregation or window on the same key. The rebalance hint inserts that shuffle.
    """
    return facts.join(lookup.hint("rebalance"), list(keys), how)
