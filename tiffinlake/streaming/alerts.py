"""Maintain active ghosting alerts from the live ping and status feeds.

A stream-stream join would need a watermark on acceptances, which can arrive arbitrarily late, and could not
retract an alert. Instead, both feeds are persisted and each micro-batch re-evaluates the orders it could affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.functions.time import time_bucket_start
from tiffinlake.loads.ghosting import (
    get_acceptance_partitions,
    find_affected_orders,
    read_pings_in_windows,
)
from tiffinlake.loads.upsert import replace_orders, upsert, upsert_timed_orders
from tiffinlake.operators.events import EVENT_KEY
from tiffinlake.operators.ghosting import (
    DEFAULT_GHOSTING_RULE,
    GhostingRule,
    accepted_orders,
    detect_ghosting,
)
from tiffinlake.operators.pings import clean_pings, with_dedup_key
from tiffinlake.operators.tracks import TRACK_SLICE_DURATION
from tiffinlake.session import checkpoint, run_in_parallel
from tiffinlake.sources import layout
from tiffinlake.sources.warehouse import Warehouse
from tiffinlake.streaming.pings import is_timely
from tiffinlake.streaming.runner import materialize_batch, start_stream

ALERT_COLUMNS = (
    "order_id",
    "driver_id",
    "accepted_ts",
    "ping_count",
    "movement_meters",
    "ghosting_status",
)

PENDING_ACCEPTANCES = "live_ghosting_waiting"


def start_ghosting_alerts(
    warehouse: Warehouse,
    raw_pings_df: DataFrame,
    status_log_df: DataFrame,
    orders_df: DataFrame,
    trigger_interval: str | None = None,
    rule: GhostingRule = DEFAULT_GHOSTING_RULE,
) -> StreamingQuery:
    """Start a query that maintains one alert per order that appears ghosted, given the data received so far.

    An alert is raised as soon as the acceptance arrives, even if no ping ever does, and is retracted when
    pings or an earlier acceptance clear the order. It is provisional until its window has ended.
    Drivers are looked up in the static `orders_df`. Acceptances with no matching driver stay pending until
    `assess_pending_acceptances` resolves them.
    """
    pings_df = with_dedup_key(
        clean_pings(raw_pings_df).filter(is_timely() & col("driver_id").isNotNull())
    ).select(
        "driver_id",
        "ping_ts",
        "event_date",
        col("latitude_rounded").alias("latitude"),
        col("longitude_rounded").alias("longitude"),
    )
    acceptances_df = status_log_df.filter(col("status") == "ACCEPTED").select(
        *EVENT_KEY
    )

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch_df = materialize_batch(batch_warehouse, _compact_batch(batch_df))
        new_pings_df = batch_df.select(
            "driver_id", "event_date", inline("pings")
        ).select(*pings_df.columns)
        unmatched_df = (
            batch_df.select(*EVENT_KEY)
            .dropna()
            .join(_get_assigned_order_ids(orders_df), "order_id", "anti")
        )
        batch_warehouse.table(PENDING_ACCEPTANCES).append(unmatched_df)
        _update_alerts(
            batch_warehouse, new_pings_df, accepted_orders(orders_df, batch_df), rule
        )

    combined_df = pings_df.unionByName(acceptances_df, allowMissingColumns=True)
    return start_stream(
        layout.LIVE_GHOSTING_ALERTS.name,
        combined_df,
        warehouse,
        process_batch,
        trigger_interval,
    )


def assess_pending_acceptances(
    warehouse: Warehouse,
    orders_df: DataFrame,
    rule: GhostingRule = DEFAULT_GHOSTING_RULE,
) -> None:
    """Evaluate pending acceptances that have a driver in a newer orders dump. Call only while the stream is stopped."""
    pending_table = warehouse.table(PENDING_ACCEPTANCES)
    matched_df = accepted_orders(orders_df, pending_table.read())
    if not matched_df.isEmpty():
        _update_alerts(
            warehouse,
            warehouse.table(layout.LIVE_GHOSTING_PINGS).read(set()),
            matched_df,
            rule,
        )
        pending_table.replace(
            pending_table.read().join(
                _get_assigned_order_ids(orders_df), "order_id", "anti"
            )
        )


def _compact_batch(batch_df: DataFrame) -> DataFrame:
    """Deduplicate acceptances and collect distinct `pings` per driver and time bucket, so repeated scans are cheap."""
    ping = when(col("ping_ts").isNotNull(), struct("ping_ts", "latitude", "longitude"))
    grouped = batch_df.groupBy(
        time_bucket_start("ping_ts", TRACK_SLICE_DURATION).alias("slice"),
        "driver_id",
        "event_date",
        *EVENT_KEY,
    )
    return grouped.agg(sort_array(collect_set(ping)).alias("pings")).drop("slice")


def _get_assigned_order_ids(orders_df: DataFrame) -> DataFrame:
    return orders_df.filter(col("driver_id").isNotNull()).select("order_id")


def _merge_earliest_acceptances(stored: DataFrame, new: DataFrame) -> DataFrame:
    agg_exprs = [
        min_by("driver_id", "accepted_ts").alias("driver_id"),
        F.min("accepted_ts").alias("accepted_ts"),
    ]
    return stored.unionByName(new).groupBy("order_id").agg(*agg_exprs)


def _merge_active_alerts(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    return replace_orders(alerts, verdicts).filter(col("ghosting_status") != "MOVED")


def _update_alerts(
    warehouse: Warehouse,
    new_pings_df: DataFrame,
    new_acceptances_df: DataFrame,
    rule: GhostingRule,
) -> None:
    pings_table = warehouse.table(layout.LIVE_GHOSTING_PINGS)
    _, affected_df = run_in_parallel(
        warehouse.spark,
        lambda: pings_table.append(new_pings_df),
        lambda: _upsert_acceptances(
            warehouse, checkpoint(new_acceptances_df), new_pings_df, rule
        ),
    )
    # A ping resent in a later batch is stored again. Deduplicating on read avoids a table lookup on every append.
    results_df = detect_ghosting(
        affected_df,
        read_pings_in_windows(pings_table, affected_df, rule).distinct(),
        rule,
    ).select(*ALERT_COLUMNS)
    upsert(
        warehouse.table(layout.LIVE_GHOSTING_ALERTS),
        checkpoint(results_df),
        _merge_active_alerts,
    )


def _upsert_acceptances(
    warehouse: Warehouse, new: DataFrame, new_pings_df: DataFrame, rule: GhostingRule
) -> DataFrame:
    """Upsert the `new` acceptances and return the orders whose ghosting status they or the new pings could change."""
    by_day_table = warehouse.table(layout.LIVE_GHOSTING_ACCEPTANCES_BY_DAY)
    _, changed_df = upsert_timed_orders(
        warehouse.table(layout.LIVE_GHOSTING_ACCEPTANCES),
        by_day_table,
        new,
        _merge_earliest_acceptances,
    )
    ping_affected_df = find_affected_orders(
        by_day_table.read(get_acceptance_partitions(new_pings_df, rule)),
        new_pings_df,
        rule,
    )
    return checkpoint(changed_df.unionByName(ping_affected_df).distinct())
