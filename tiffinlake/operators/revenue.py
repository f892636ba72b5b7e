"""Order revenue metrics: settled amounts, driver payouts, commission and margins.

Settlement lines and payouts are each aggregated per order before any join to avoid join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from tiffinlake.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_money,
    null_to_zero,
    safe_divide,
)
from tiffinlake.functions.time import month_start
from tiffinlake.operators.orders import ORDER_HEADER_COLUMNS, app_total
from tiffinlake.operators.vendors import join_vendors_as_of
from tiffinlake.session import checkpoint


def sum_settlements_by_order(settlements: DataFrame) -> DataFrame:
    """Sum the settled and refunded net amounts of matched lines per order, preserving the processor's signs."""
    is_refund = col("is_refund")
    return (
        settlements.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            sum_money("net_amount", where=~is_refund).alias("settled_net_amount"),
            sum_money("net_amount", where=is_refund).alias("refund_net_amount"),
            count("*").alias("matched_settlement_lines"),
            count_if(is_refund).alias("refund_settlement_lines"),
            count_if(~is_refund).alias("non_refund_settlement_lines"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def build_profitability_mart(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compare each order's app total with its settled amount. Revenue is provisional: payouts are not yet deducted."""
    totals = orders.select(*ORDER_HEADER_COLUMNS, app_total().alias("app_total_amount"))
    settled_net = col("settled_net_amount")
    return totals.join(
        sum_settlements_by_order(settlements).drop("last_ingested_at"),
        "order_id",
        "left",
    ).withColumns(
        {
            "app_vs_settlement_net_diff": (col("app_total_amount") - settled_net).cast(
                MONEY_TOTAL_TYPE
            ),
            "net_revenue_provisional": null_to_zero(
                settled_net + col("refund_net_amount")
            ).cast(MONEY_TOTAL_TYPE),
        }
    )


def sum_payouts_by_order(payouts: DataFrame) -> DataFrame:
    """Drop exact duplicate rows and aggregate payouts per order."""
    return (
        payouts.distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("payout_rows"),
            sum_money("driver_payout_amount").alias("pay"),
            sum_money("driver_surge_bonus_amount").alias("bonus"),
            sum_money("customer_surge_fee").alias("surge_fee"),
            bool_or(
                greatest("driver_surge_bonus_amount", "customer_surge_fee") > 0
            ).alias("is_surge"),
            F.min("driver_id").alias("lowest_payee"),
            F.max("driver_id").alias("highest_payee"),
        )
    )


def net_revenue(profitability: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute each order's revenue net of refunds, driver pay and surge bonuses."""
    pay = null_to_zero("pay")
    bonus = null_to_zero("bonus")
    return profitability.join(sum_payouts_by_order(payouts), "order_id", "left").select(
        "order_id",
        "order_value_app",
        "app_total_amount",
        (null_to_zero("non_refund_settlement_lines") > 0).alias("is_settled"),
        "net_revenue_provisional",
        pay.alias("driver_payout_amount"),
        bonus.alias("driver_surge_bonus_amount"),
        (col("net_revenue_provisional") - pay - bonus)
        .cast(MONEY_TOTAL_TYPE)
        .alias("net_revenue"),
    )


def compute_reconciled_revenue(
    orders: DataFrame,
    settlements: DataFrame,
    refunds: DataFrame,
    clawbacks: DataFrame,
    payouts: DataFrame,
) -> DataFrame:
    """Compute each order's revenue from its charges, linked refunds, vendor clawbacks and driver costs.

    Unlike `net_revenue`, this includes refunds that do not reference their order, and refunds never increase revenue.
    """
    cash_flows = {
        "collected_amount": (settlements.filter(~col("is_refund")), col("net_amount")),
        "refunded_amount": (refunds, -col("refund_net_amount")),
        "recovered_amount": (clawbacks.distinct(), col("recovered_amount")),
        "driver_cost": (
            payouts.distinct(),
            null_to_zero("driver_payout_amount")
            + null_to_zero("driver_surge_bonus_amount"),
        ),
    }
    ledger = orders.select("order_id", "vendor_id", lit(True).alias("is_order"))
    for col_name, (df, amount) in cash_flows.items():
        ledger = ledger.unionByName(
            df.select("order_id", amount.alias(col_name)), allowMissingColumns=True
        )
    collected, refunded, recovered, driver_cost = map(col, cash_flows)
    return (
        ledger.groupBy("order_id")
        .agg(
            bool_or("is_order").alias("is_order"),
            F.max("vendor_id").alias("vendor_id"),
            *(sum_money(col_name).alias(col_name) for col_name in cash_flows),
        )
        .filter("is_order")
        .drop("is_order")
        .withColumn(
            "reconciled_revenue",
            (collected - refunded + recovered - driver_cost).cast(MONEY_TOTAL_TYPE),
        )
    )


def allocate_waste_liability(
    staged_orders: DataFrame,
    settlements: DataFrame,
    refunds: DataFrame,
    clawbacks: DataFrame,
    payouts: DataFrame,
) -> DataFrame:
    """Allocate the food and driver costs of each order that was cancelled after preparation.

    The customer bears the amount collected and not refunded, the vendor the amount clawed back, and the platform
    the remainder. Ties for `main_payer` go to the platform first, then the vendor.
    """
    cancelled_orders = staged_orders.filter("cancelled_after_food_prepared")
    cancelled_orders = checkpoint(
        cancelled_orders.select("order_id", "vendor_id", "order_value_app")
    )
    cash_flows = (
        df.join(cancelled_orders, "order_id", "semi")
        for df in (settlements, refunds, clawbacks, payouts)
    )
    food_value = null_to_zero("order_value_app")
    vendor_share = col("recovered_amount")
    customer_share = (col("collected_amount") - col("refunded_amount")).cast(
        MONEY_TOTAL_TYPE
    )
    platform_share = (
        food_value + col("driver_cost") - customer_share - vendor_share
    ).cast(MONEY_TOTAL_TYPE)
    main_payer = when(
        platform_share >= greatest(vendor_share, customer_share), "PLATFORM"
    ).when(vendor_share >= customer_share, "VENDOR")
    return (
        compute_reconciled_revenue(cancelled_orders, *cash_flows)
        .join(cancelled_orders.drop("vendor_id"), "order_id")
        .select(
            "order_id",
            "vendor_id",
            food_value.alias("food_value"),
            "driver_cost",
            "refunded_amount",
            customer_share.alias("borne_by_customer"),
            vendor_share.alias("borne_by_vendor"),
            platform_share.alias("borne_by_platform"),
            main_payer.otherwise("CUSTOMER").alias("main_payer"),
        )
    )


def _value_band(value: Column, edges: Sequence[float]) -> Column:
    if not edges or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Band edges must be given in rising order, not as {edges}.")
    band = when(value.isNull(), "UNKNOWN").when(value < edges[0], f"<{edges[0]:g}")
    for low, high in pairwise(edges):
        band = band.when(value < high, f"{low:g}-{high:g}")
    return band.otherwise(f"{edges[-1]:g}+")


def compute_margins_by_value_band(
    revenue: DataFrame, edges: Sequence[float] = (20, 50, 100)
) -> DataFrame:
    """Aggregate net revenue by order value band. Only settled orders count, so pending payments don't show as losses."""
    settled_revenue = when(col("is_settled"), col("net_revenue"))
    return revenue.groupBy(
        _value_band(col("order_value_app"), edges).alias("value_band")
    ).agg(
        count("*").alias("total_orders"),
        count(settled_revenue).alias("settled_orders"),
        sum_money(settled_revenue).alias("total_net_revenue"),
        safe_divide(sum_money(settled_revenue), count(settled_revenue)).alias(
            "avg_net_revenue"
        ),
        count_if(settled_revenue < 0).alias("loss_orders"),
        safe_divide(count_if(settled_revenue < 0), count(settled_revenue)).alias(
            "loss_share"
        ),
    )


def find_payout_issues(payouts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders whose payouts are inconsistent with the order record, each with its highest-priority issue."""
    order_status = orders.select(
        "order_id", "driver_id", col("delivered_at").isNotNull().alias("was_delivered")
    )
    was_delivered = col("was_delivered")
    was_paid = col("payout_rows").isNotNull()
    driver_id = col("driver_id")
    issue = (
        when(was_delivered.isNull(), "UNKNOWN_ORDER")
        .when(was_delivered & ~was_paid, "UNPAID")
        .when(was_paid & ~was_delivered, "NOT_DELIVERED")
        .when(
            (col("lowest_payee") != driver_id) | (col("highest_payee") != driver_id),
            "WRONG_DRIVER",
        )
    )
    return (
        order_status.join(sum_payouts_by_order(payouts), "order_id", "full")
        .select(
            "order_id",
            issue.alias("issue"),
            driver_id.alias("order_driver_id"),
            null_to_zero("payout_rows").alias("payout_rows"),
            null_to_zero(col("pay") + col("bonus"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("paid_amount"),
        )
        .filter(col("issue").isNotNull())
    )


def compute_surge_subsidy(
    orders: DataFrame, payouts: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compare surge bonuses paid to drivers with surge fees collected from customers."""
    bonuses = sum_money("bonus")
    fees = sum_money("surge_fee")
    return (
        orders.join(sum_payouts_by_order(payouts), "order_id", "left")
        .groupBy(*by)
        .agg(
            count("*").alias("total_orders"),
            count_if("is_surge").alias("surge_orders"),
            bonuses.alias("surge_bonus_amount"),
            fees.alias("surge_fee_amount"),
            (bonuses - fees).cast(MONEY_TOTAL_TYPE).alias("net_subsidy"),
            safe_divide(fees, bonuses).alias("fee_coverage"),
        )
    )


def compute_monthly_commission(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Sum commission and customer fees on delivered orders per vendor and month, using the rate as of order creation."""
    delivered_orders = orders.filter(col("delivered_at").isNotNull())
    rate = col("commission_rate_decimal")
    commission = sum_money(F.round(col("order_value_app") * rate, 4))
    fees = sum_money(
        null_to_zero("delivery_fee") + null_to_zero("small_order_surcharge")
    )
    return (
        join_vendors_as_of(
            delivered_orders, vendors, "created_at", "commission_rate_decimal"
        )
        .groupBy("vendor_id", month_start("created_at").alias("month_start"))
        .agg(
            count("*").alias("delivered_orders"),
            count_if(rate.isNull()).alias("orders_without_rate"),
            sum_money("order_value_app").alias("order_value"),
            commission.alias("commission_amount"),
            fees.alias("customer_fees"),
            (commission + fees).cast(MONEY_TOTAL_TYPE).alias("platform_revenue"),
        )
    )
