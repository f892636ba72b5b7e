"""Settlement reconciliation, refund, payout and revenue jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.functions.time import week_start
from tiffinlake.operators import refunds, revenue, settlements
from tiffinlake.plans.star import AS_OF, StarSchema
from tiffinlake.sources.warehouse import Warehouse


def settlement_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish settlement lines with normalized references, dates and amounts, plus a refund flag and an id."""
    return Warehouse(spark, output).publish(
        "settlement_clean", StarSchema(spark, source).clean_settlements
    )


def settlement_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish every settlement line with its order and discrepancy. Unmatched lines are kept for reconciliation."""
    return Warehouse(spark, output).publish(
        "settlement_facts", StarSchema(spark, source).settlements
    )


def order_profitability(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the settlement fact table and a derived mart of each order's app price, settled amount and provisional revenue."""
    star = StarSchema(spark, source)
    warehouse = Warehouse(spark, output)
    settlement_lines = warehouse.publish("settlement_facts", star.settlements)
    return warehouse.publish(
        "order_profitability",
        revenue.build_profitability_mart(star.orders, settlement_lines),
    )


def settlement_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute net settled revenue, refunded amount and match rate per settlement week."""
    week = week_start("settlement_date").alias("week_start_date")
    return settlements.compute_settlement_metrics(
        StarSchema(spark, source).settlements, by=[week]
    )


def settlement_discrepancies(
    spark: SparkSession, source: str, *, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find orders where the amount the processor collected differs from the app charge, reporting fees separately."""
    return settlements.find_price_discrepancies(
        StarSchema(spark, source).settlements, tolerance
    )


def settlement_amount_match(
    spark: SparkSession, source: str, *, max_days: int = 7
) -> DataFrame:
    """Propose a matching order, by amount and date, for each payment whose reference is missing or unknown."""
    star = StarSchema(spark, source)
    return settlements.propose_order_matches(
        star.reusable_settlements, star.orders, max_days
    )


def settlement_control_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-file control totals to verify that matching preserves line counts and amounts, and to quantify duplicates."""
    star = StarSchema(spark, source)
    return settlements.compute_control_totals(
        star.feed("settlement_lines"), star.orders
    )


def unsettled_orders_weekly(
    spark: SparkSession, source: str, *, as_of: date = AS_OF, due_days: int = 14
) -> DataFrame:
    """Summarize delivered but unsettled orders by week. These orders never appear in discrepancy reports."""
    star = StarSchema(spark, source)
    return settlements.compute_receivables_aging(
        star.orders, star.settlements, as_of, due_days
    )


def refund_links(spark: SparkSession, source: str) -> DataFrame:
    """Link each refund line to the payment and order it reverses, normalizing its amount to a negative value."""
    return StarSchema(spark, source).refunds


def unrecovered_refunds(spark: SparkSession, source: str) -> DataFrame:
    """Compute the refunded amount per vendor that was never clawed back."""
    star = StarSchema(spark, source)
    return refunds.compute_refund_recovery(
        star.refunds, star.orders, star.feed("refund_clawbacks")
    )


def order_net_revenue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each order's net revenue after refunds, driver pay and surge bonuses."""
    return Warehouse(spark, output).publish(
        "order_net_revenue", StarSchema(spark, source).net_revenue
    )


def order_reconciled_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute each order's revenue after deduplicating settlement lines, linking refunds and adding clawbacks."""
    star = StarSchema(spark, source)
    return revenue.compute_reconciled_revenue(star.orders, *_get_financial_inputs(star))


def wasted_food_liability(spark: SparkSession, source: str) -> DataFrame:
    """Allocate the cost of each order cancelled after preparation among the customer, vendor and platform."""
    star = StarSchema(spark, source)
    return revenue.allocate_waste_liability(
        star.staged_orders, *_get_financial_inputs(star)
    )


def _get_financial_inputs(
    star: StarSchema,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return deduplicated settlement lines, their refunds linked to orders, clawbacks and payouts."""
    settlement_lines = star.unique_settlements
    return (
        settlement_lines,
        refunds.link_refunds(settlement_lines, star.orders),
        star.feed("refund_clawbacks"),
        star.feed("driver_payouts"),
    )


def margin_by_order_size(
    spark: SparkSession, source: str, *, edges: Sequence[float] = (20, 50, 100)
) -> DataFrame:
    """Compute net revenue and the share of loss-making orders per order value band, to assess small-order profitability."""
    return revenue.compute_margins_by_value_band(
        StarSchema(spark, source).net_revenue, edges
    )


def payout_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find missing payouts and payouts made for undelivered orders, for unknown orders or to the wrong driver."""
    star = StarSchema(spark, source)
    return revenue.find_payout_issues(star.feed("driver_payouts"), star.orders)


def surge_subsidy_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Compare surge fees collected with surge bonuses paid, per week."""
    star = StarSchema(spark, source)
    week = week_start("created_at").alias("week_start_date")
    return revenue.compute_surge_subsidy(
        star.orders, star.feed("driver_payouts"), by=[week]
    )


def vendor_commission_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute platform commission and fees per vendor and month, using the rate in effect when each order was placed."""
    star = StarSchema(spark, source)
    return revenue.compute_monthly_commission(star.orders, star.vendors)
