"""Jobs that build the order fact, status events, line items and calendar dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.operators import baskets, calendar, events, orders
from tiffinlake.operators.quality import validate_order_dump
from tiffinlake.plans.star import DUMPED_AT, StarSchema
from tiffinlake.sources.feeds import read_feed
from tiffinlake.sources.warehouse import Warehouse


def order_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dumped_at: datetime = DUMPED_AT,
) -> DataFrame:
    """Validate the daily order dump and publish it as the order fact, with outcome flags and the dump timestamp."""
    dump = read_feed(spark, source, "app_orders")
    validate_order_dump(dump)
    return Warehouse(spark, output).publish(
        "order_facts", orders.build_order_fact(dump, dumped_at)
    )


def order_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute order count, gross app revenue and late delivery rate per day, per month and overall."""
    return orders.compute_order_metrics_by_period(StarSchema(spark, source).orders)


def order_events_derived(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish placement, delivery and cancellation events derived from the dump, for use without a status log."""
    derived_events = events.derive_milestone_events(
        read_feed(spark, source, "app_orders")
    )
    return Warehouse(spark, output).publish("order_events_derived", derived_events)


def order_events_extended(spark: SparkSession, source: str) -> DataFrame:
    """Derive events from all six milestone columns of the dump, enabling ghosting detection without a status log."""
    return events.derive_milestone_events(
        read_feed(spark, source, "app_orders"), events.ALL_MILESTONES
    )


def order_events_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish deduplicated status log events, quarantining rows with a missing order ID, status or timestamp."""
    warehouse = Warehouse(spark, output)
    status_log = read_feed(spark, source, "order_status_audit")
    warehouse.publish(
        "order_events_audit_incomplete", status_log.filter(~events.is_complete_event())
    )
    return warehouse.publish(
        "order_events_audit", events.deduplicate_logged_events(status_log)
    )


def order_events_combined(
    spark: SparkSession,
    source: str,
    *,
    milestones: Mapping[str, str] = events.ALL_MILESTONES,
) -> DataFrame:
    """Build each order's event history from the status log, filling gaps from the dump's milestone columns."""
    star = StarSchema(spark, source)
    return events.combine_events(star.events, star.orders, milestones)


def time_in_status(spark: SparkSession, source: str) -> DataFrame:
    """Compute each order's time in each status from the events, since order rows are overwritten in place."""
    return events.compute_status_durations(StarSchema(spark, source).events)


def order_items(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish one row per line item across all JSON layouts, quarantining orders that cannot be parsed."""
    warehouse = Warehouse(spark, output)
    dump = read_feed(spark, source, "app_orders")
    warehouse.publish("order_items_unreadable", baskets.find_unparseable_baskets(dump))
    return warehouse.publish("order_items", baskets.extract_basket_items(dump))


def date_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the date dimension for the date range of the orders."""
    date_dim = calendar.build_date_dimension(
        read_feed(spark, source, "app_orders"), "created_at"
    )
    return Warehouse(spark, output).publish("date_dimension", date_dim)


def order_date_time_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the time-of-day dimension and return each order with its date and time dimension keys."""
    time_dim = Warehouse(spark, output).publish(
        "time_dimension", calendar.build_time_dimension(spark)
    )
    order_times = read_feed(spark, source, "app_orders").select(
        "order_id", "created_at"
    )
    keyed_orders = calendar.with_calendar_keys(
        order_times, "created_at", prefix="created"
    ).drop("created_at")
    return calendar.with_time_of_day(keyed_orders, time_dim, "created_time_id")


def fact_calendar_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add calendar keys to the event, dispatch, ping and settlement facts, and count rows outside the calendar.

    Publishes the date and time dimensions. Registers both, and each fact as `<fact>_keyed`, as temp views.
    """
    star = StarSchema(spark, source)
    warehouse = Warehouse(spark, output)
    date_dim = warehouse.publish(
        "date_dimension", calendar.build_date_dimension(star.orders, "created_at")
    )
    time_dim = warehouse.publish("time_dimension", calendar.build_time_dimension(spark))
    facts = {
        "order_events_audit": star.events,
        "driver_assignment_facts": star.assignments,
        "gps_dedup": star.pings,
        "settlement_facts": star.settlements,
    }
    keyed_facts = {
        name: calendar.add_fact_calendar_keys(name, df) for name, df in facts.items()
    }
    views = {"date_dimension": date_dim, "time_dimension": time_dim} | {
        f"{name}_keyed": keyed_facts[name] for name in keyed_facts
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return calendar.compute_calendar_coverage(keyed_facts, date_dim, time_dim)
