"""The standard reports of a built warehouse, and the tables that they need beyond the core ones."""

from __future__ import annotations

from datetime import date
from functools import partial

from tiffinlake.operators.customers import build_customer_dimension
from tiffinlake.operators.dispatch import build_assignment_facts
from tiffinlake.operators.refunds import link_refunds
from tiffinlake.plans.catalog import Job
from tiffinlake.plans.drivers import jobs as drivers
from tiffinlake.plans.finance import jobs as finance
from tiffinlake.plans.fulfillment import jobs as fulfillment
from tiffinlake.plans.growth import jobs as growth
from tiffinlake.plans.orders import jobs as orders
from tiffinlake.plans.pings import jobs as pings
from tiffinlake.plans.star import StarSchema
from tiffinlake.session import run_in_parallel
from tiffinlake.sources.warehouse import Warehouse

# Each report, with the column whose sum stands for its content.
REPORTS = {
    fulfillment.vendor_wait_ranking: "measured_orders",
    fulfillment.late_rate_by_neighborhood: "late_orders",
    drivers.repeat_ghosters: "ghosted_orders",
    fulfillment.prepared_food_waste: "wasted_order_value",
    finance.margin_by_order_size: "total_net_revenue",
    finance.settlement_discrepancies: "gross_discrepancy",
    finance.unrecovered_refunds: "unrecovered_amount",
    finance.surge_subsidy_weekly: "net_subsidy",
    growth.month1_retention: "retained_customers",
    growth.cuisine_trends: "orders_month_3",
    growth.time_to_first_order: "never_ordered",
    growth.top_customers: "lifetime_value",
    orders.order_kpis: "gross_app_revenue",
    fulfillment.kitchen_metrics: "cancelled_after_prep",
    drivers.dispatch_metrics: "ghosted",
    drivers.driver_daily_activity: "ping_count",
    pings.late_ping_volume: "late_pings",
    finance.settlement_kpis: "net_settled_revenue",
}
_AS_OF_DATE_REPORTS = (growth.month1_retention, growth.cuisine_trends)


def write_report_inputs(warehouse: Warehouse, source: str) -> None:
    """Store the further facts and dimensions, except those that the warehouse's batch has stored before."""
    raw = StarSchema(warehouse.spark, source)
    built = StarSchema(warehouse.spark, warehouse.path)
    inputs = {
        "order_headers": lambda: raw.orders.drop("order_details"),
        "payout_facts": lambda: raw.feed("driver_payouts").distinct(),
        "clawback_facts": lambda: raw.feed("refund_clawbacks").distinct(),
        "geo_area_dimension": lambda: raw.feed("geo_areas"),
        "customer_dimension": lambda: build_customer_dimension(
            raw.feed("app_customers"), raw.orders
        ),
        "refund_facts": lambda: link_refunds(built.settlements, raw.orders),
        "driver_assignment_facts": lambda: build_assignment_facts(
            raw.feed("assignment_attempts"), built.pings, built.events
        ),
    }

    def store(name: str) -> None:
        table = warehouse.table(name)
        if not table.is_written():
            table.replace(inputs[name]())

    run_in_parallel(warehouse.spark, *(partial(store, name) for name in inputs))


def publish_reports(warehouse: Warehouse, as_of: date) -> dict[str, str]:
    """Run every report on the warehouse, store it there and make it readable by name. Returns their control columns."""

    def publish(report: Job) -> None:
        rows = report(
            warehouse.spark,
            warehouse.path,
            **({"as_of": as_of} if report in _AS_OF_DATE_REPORTS else {}),
        )
        warehouse.publish(report.__name__, rows).createOrReplaceTempView(
            report.__name__
        )

    run_in_parallel(warehouse.spark, *(partial(publish, report) for report in REPORTS))
    return {report.__name__: column for report, column in REPORTS.items()}
