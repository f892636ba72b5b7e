"""Incrementally update stored ghosting results for late-arriving pings and acceptances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, to_date, when

from tiffinlake.functions.time import time_bucket_start
from tiffinlake.loads.upsert import replace_orders
from tiffinlake.operators.ghosting import (
    DEFAULT_GHOSTING_RULE,
    GhostingRule,
    detect_ghosting,
)
from tiffinlake.session import checkpoint
from tiffinlake.sources.layout import DRIVER_GHOSTING, GPS_DEDUP
from tiffinlake.sources.warehouse import (
    Partitions,
    Table,
    Warehouse,
    collect_distinct_partitions,
)

ACCEPTANCE_COLUMNS = ["order_id", "driver_id", "accepted_ts"]
_BUCKET_JOIN_KEYS = ["slice", "driver_id"]


def _explode_window_buckets(acceptances: DataFrame, rule: GhostingRule) -> DataFrame:
    """Explode each order into two rows, one for each time bucket that its window can overlap."""
    first_bucket = time_bucket_start("accepted_ts", rule.window)
    return acceptances.withColumn(
        "slice", explode(array(first_bucket, first_bucket + lit(rule.window)))
    )


def _with_ping_bucket(pings: DataFrame, rule: GhostingRule) -> DataFrame:
    return pings.withColumn("slice", time_bucket_start("ping_ts", rule.window))


def find_affected_orders(
    acceptances: DataFrame, pings: DataFrame, rule: GhostingRule
) -> DataFrame:
    """Return the accepted orders whose window may contain one of `pings`. An order can appear twice.

    Orders are joined to their driver's distinct ping time buckets rather than to individual pings.
    """
    ping_buckets = _with_ping_bucket(pings, rule).select(*_BUCKET_JOIN_KEYS).distinct()
    return (
        _explode_window_buckets(acceptances, rule)
        .join(ping_buckets, _BUCKET_JOIN_KEYS, "semi")
        .select(*ACCEPTANCE_COLUMNS)
    )


def read_pings_in_windows(
    ping_table: Table, acceptances: DataFrame, rule: GhostingRule
) -> DataFrame:
    """Read the stored pings that may fall in the orders' windows, scanning only the overlapping date partitions."""
    dates = sequence(
        to_date("accepted_ts"), to_date(col("accepted_ts") + lit(rule.window))
    )
    pings = ping_table.read(collect_distinct_partitions(acceptances, explode(dates)))
    return _with_ping_bucket(pings, rule).join(
        _explode_window_buckets(acceptances, rule)
        .select(*_BUCKET_JOIN_KEYS)
        .distinct(),
        _BUCKET_JOIN_KEYS,
        "semi",
    )


def get_acceptance_partitions(pings: DataFrame, rule: GhostingRule) -> Partitions:
    """Return the acceptance date partitions that can hold an order whose window contains one of `pings`."""
    dates = sequence(to_date(col("ping_ts") - lit(rule.window)), to_date("ping_ts"))
    return collect_distinct_partitions(pings, explode(dates))


def refresh_ghosting(
    warehouse: Warehouse,
    acceptances: DataFrame,
    new_pings: DataFrame,
    rule: GhostingRule = DEFAULT_GHOSTING_RULE,
) -> None:
    """Recompute ghosting for orders that are new, changed driver or acceptance time, or are affected by `new_pings`.

    `acceptances` must hold every acceptance of each order that may have changed, so that one of them identifies the
    partition of its stored result. The pings must already be merged into the ping fact table. Only the relevant date
    partitions are read, and only those with stale results are rewritten. If an order's `driver_id` is now null, its
    result is deleted.
    """
    table = warehouse.table(DRIVER_GHOSTING)
    acceptances = acceptances.select(*ACCEPTANCE_COLUMNS)
    partitions = table.partitions_of(acceptances) | get_acceptance_partitions(
        new_pings, rule
    )
    stored_acceptances = table.read(partitions, like=acceptances).select(
        *ACCEPTANCE_COLUMNS
    )
    first_acceptances = acceptances.groupBy("order_id", "driver_id").agg(
        F.min("accepted_ts").alias("accepted_ts")
    )
    affected_orders = find_affected_orders(
        replace_orders(stored_acceptances, first_acceptances), new_pings, rule
    )
    stale_orders = checkpoint(
        first_acceptances.join(stored_acceptances, ACCEPTANCE_COLUMNS, "anti")
        .unionByName(affected_orders)
        .distinct()
    )

    assigned_orders = stale_orders.dropna(subset=["driver_id"])
    new_results = checkpoint(
        detect_ghosting(
            assigned_orders,
            read_pings_in_windows(warehouse.table(GPS_DEDUP), assigned_orders, rule),
            rule,
        )
    )
    partitions = table.partitions_of(
        stored_acceptances.join(stale_orders, "order_id", "semi").unionByName(
            stale_orders
        )
    )
    unchanged_results = table.read(partitions, like=new_results).join(
        stale_orders.select("order_id"), "order_id", "anti"
    )
    table.replace_partitions(unchanged_results.unionByName(new_results), partitions)


def classify_verdict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each row of `after` with its previous values and a `merge_action` of INSERTED, UPDATED or UNCHANGED."""
    result_columns = ("ping_count", "ghosting_status")
    previous = before.select(
        "order_id",
        *(col(column).alias(f"{column}_before") for column in result_columns),
    )
    merge_action = (
        when(col("ping_count_before").isNull(), "INSERTED")
        .when(col("ping_count_before") != col("ping_count"), "UPDATED")
        .otherwise("UNCHANGED")
    )
    comparison = after.select(*ACCEPTANCE_COLUMNS, *result_columns).join(
        previous, "order_id", "left"
    )
    return comparison.withColumn("merge_action", merge_action)
