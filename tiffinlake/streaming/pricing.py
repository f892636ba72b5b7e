"""Compute live surge pricing signals from the status and ping feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.functions.time import hour_start
from tiffinlake.loads.upsert import add_missing, upsert, upsert_timed_orders
from tiffinlake.operators.events import (
    CORE_MILESTONES,
    EVENT_KEY,
    get_first_status_times,
    time_column,
)
from tiffinlake.operators.fulfillment import with_delivery_cycle
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.pings import clean_pings
from tiffinlake.operators.pricing import (
    DEFAULT_SURGE_RULE,
    SurgeRule,
    compute_hourly_demand,
    compute_platform_supply,
    compute_surge_signals,
)
from tiffinlake.operators.vendors import get_current_vendors
from tiffinlake.session import checkpoint, run_in_parallel
from tiffinlake.sources import layout
from tiffinlake.sources.warehouse import Warehouse
from tiffinlake.streaming.pings import is_timely
from tiffinlake.streaming.runner import materialize_batch, start_stream

PENDING_ORDERS = "live_pricing_waiting"


def start_pricing_signals(
    warehouse: Warehouse,
    status_log_df: DataFrame,
    raw_pings_df: DataFrame,
    orders_df: DataFrame,
    vendors_df: DataFrame,
    trigger_interval: str | None = None,
    rule: SurgeRule = DEFAULT_SURGE_RULE,
) -> StreamingQuery:
    """Start a query that maintains hourly surge signals.

    A late event can move an order to another hour, so counts cannot simply be incremented. Instead, the job
    stores each order's earliest timestamps and each hour's drivers, and recomputes the affected hours.
    The static `orders_df` and `vendors_df` dimension are used only to look up neighborhoods. Orders missing from
    `orders_df` have no neighborhood until `resolve_pending_order_neighborhoods` finds them in a newer dump.
    """
    events_df = status_log_df.filter(col("status").isin(*CORE_MILESTONES)).select(
        *EVENT_KEY
    )
    driver_hours_df = (
        clean_pings(raw_pings_df)
        .filter(is_timely())
        .select(hour_start("ping_ts").alias("hour_ts"), "driver_id")
    )

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch_df = materialize_batch(batch_warehouse, batch_df.distinct())
        status_times_df = get_first_status_times(batch_df, CORE_MILESTONES)
        batch_warehouse.table(PENDING_ORDERS).append(
            status_times_df.join(orders_df, "order_id", "anti")
        )
        new_driver_hours_df = batch_df.filter(col("hour_ts").isNotNull()).select(
            *driver_hours_df.columns
        )
        _update_signals(
            batch_warehouse,
            _with_neighborhood(status_times_df, orders_df, vendors_df),
            new_driver_hours_df,
            rule,
        )

    combined_df = events_df.unionByName(driver_hours_df, allowMissingColumns=True)
    return start_stream(
        layout.LIVE_PRICING_SIGNALS.name,
        combined_df,
        warehouse,
        process_batch,
        trigger_interval,
    )


def resolve_pending_order_neighborhoods(
    warehouse: Warehouse,
    orders_df: DataFrame,
    vendors_df: DataFrame,
    rule: SurgeRule = DEFAULT_SURGE_RULE,
) -> None:
    """Backfill neighborhoods for pending orders found in a newer dump. Call only while the stream is stopped."""
    pending_table = warehouse.table(PENDING_ORDERS)
    matched_df = pending_table.read().join(orders_df, "order_id", "semi")
    if not matched_df.isEmpty():
        empty_driver_hours_df = warehouse.table(layout.LIVE_PRICING_DRIVER_HOURS).read(
            set()
        )
        _update_signals(
            warehouse,
            _with_neighborhood(matched_df, orders_df, vendors_df),
            empty_driver_hours_df,
            rule,
        )
        pending_table.replace(pending_table.read().join(orders_df, "order_id", "anti"))


def _with_neighborhood(
    status_times_df: DataFrame, orders_df: DataFrame, vendors_df: DataFrame
) -> DataFrame:
    with_vendor_df = status_times_df.join(
        orders_df.select("order_id", "vendor_id"), "order_id", "left"
    )
    return join_lookup(
        with_vendor_df,
        get_current_vendors(vendors_df, "neighborhood_canonical"),
        ["vendor_id"],
    ).drop("vendor_id")


def _merge_earliest_times(stored: DataFrame, new: DataFrame) -> DataFrame:
    agg_columns = [*map(time_column, CORE_MILESTONES), "neighborhood_canonical"]
    return (
        stored.unionByName(new)
        .groupBy("order_id")
        .agg(*(F.min(column).alias(column) for column in agg_columns))
    )


def _update_signals(
    warehouse: Warehouse,
    new_status_times_df: DataFrame,
    new_driver_hours_df: DataFrame,
    rule: SurgeRule,
) -> None:
    by_order_table = warehouse.table(layout.LIVE_PRICING_ORDERS)
    by_day_table = warehouse.table(layout.LIVE_PRICING_ORDERS_BY_DAY)
    driver_hours_table = warehouse.table(layout.LIVE_PRICING_DRIVER_HOURS)
    signals_table = warehouse.table(layout.LIVE_PRICING_SIGNALS)
    (before_df, after_df), _ = run_in_parallel(
        warehouse.spark,
        lambda: upsert_timed_orders(
            by_order_table,
            by_day_table,
            checkpoint(new_status_times_df),
            _merge_earliest_times,
        ),
        lambda: upsert(driver_hours_table, new_driver_hours_df, add_missing),
    )
    order_hours_df = before_df.unionByName(after_df).select(
        hour_start("placed_ts").alias("hour_ts")
    )
    affected_hours_df = checkpoint(
        order_hours_df.unionByName(new_driver_hours_df.select("hour_ts"))
        .dropna()
        .distinct()
    )
    partitions = signals_table.partitions_of(affected_hours_df)

    placed_orders_df = by_day_table.read(partitions).join(
        affected_hours_df, hour_start("placed_ts") == col("hour_ts"), "semi"
    )
    supply_df = compute_platform_supply(
        driver_hours_table.read(partitions).join(affected_hours_df, "hour_ts", "semi")
    )
    recomputed_df = compute_surge_signals(
        compute_hourly_demand(with_delivery_cycle(placed_orders_df)), supply_df, rule
    )
    unchanged_df = signals_table.read(partitions, like=recomputed_df).join(
        affected_hours_df, "hour_ts", "anti"
    )
    signals_table.replace_partitions(
        unchanged_df.unionByName(recomputed_df), partitions
    )
