"""Link refunds to their original payments and compute the amounts recovered from vendors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from tiffinlake.functions.measures import sum_money, null_to_zero
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.settlements import (
    propose_order_matches,
    with_referenced_order,
)
from tiffinlake.sources.schemas import LINEAGE_COLUMNS

_AMOUNT_JOIN_KEY = ["currency", "size", "settlement_date"]


def _min_max_reference() -> list[Column]:
    """Aggregate the min and max reference. They are equal only if all charges in the group share one reference."""
    return [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]


def _link_struct(method: str | Column, reference: Column) -> Column:
    return struct(
        lit(method).alias("link_method"), reference.alias("original_reference")
    )


def _link_if_unambiguous(method: str) -> Column:
    is_unique = col("lowest") == col("highest")
    return _link_struct(
        when(is_unique, method).otherwise("AMBIGUOUS"), when(is_unique, col("lowest"))
    )


def link_refunds(
    settlements: DataFrame, orders: DataFrame, max_days: int = 30
) -> DataFrame:
    """Return one row per refund line with its amount (always negative), original payment reference and order.

    Match rules, in priority order: the refund's own reference; charges with the same transaction id; charges
    of the same amount in the preceding `max_days` days. A rule that matches multiple references is AMBIGUOUS.
    Charges are pre-aggregated by transaction, and by amount and day, before they are joined to refunds.
    `settlements` is read several times, so it should be persisted or checkpointed.
    """
    lines = settlements.withColumn("size", F.abs("gross_amount"))
    reference = col("reference_clean")
    refunds = lines.filter("is_refund")
    charges = lines.filter(~col("is_refund") & reference.isNotNull()).withColumns(
        {
            "lowest": reference,
            "highest": reference,
            "charged_on": col("settlement_date"),
        }
    )

    transaction_links = (
        charges.groupBy("transaction_id")
        .agg(*_min_max_reference())
        .select(
            "transaction_id",
            _link_if_unambiguous("TRANSACTION_ID").alias("by_transaction"),
        )
    )
    daily_join_key = ["currency", "size", "charged_on"]
    lookback_dates = sequence(date_sub("settlement_date", max_days), "settlement_date")
    amount_links = (
        refunds.select(*_AMOUNT_JOIN_KEY)
        .distinct()
        .withColumn("charged_on", explode(lookback_dates))
        .join(
            charges.groupBy(*daily_join_key).agg(*_min_max_reference()), daily_join_key
        )
        .groupBy(*_AMOUNT_JOIN_KEY)
        .agg(*_min_max_reference())
        .select(*_AMOUNT_JOIN_KEY, _link_if_unambiguous("AMOUNT").alias("by_amount"))
    )

    direct_link = when(
        col("order_id").isNotNull(), _link_struct("OWN_REFERENCE", reference)
    )
    best_link = coalesce(
        direct_link,
        "by_transaction",
        "by_amount",
        _link_struct("NONE", lit(None).cast("string")),
    )
    linked_refunds = (
        join_lookup(
            join_lookup(refunds, transaction_links, ["transaction_id"]),
            amount_links,
            _AMOUNT_JOIN_KEY,
        )
        .withColumn("link", best_link)
        .select(
            *LINEAGE_COLUMNS,
            (-F.abs("net_amount")).alias("refund_net_amount"),
            "link.*",
        )
    )
    return with_referenced_order(
        linked_refunds, orders.select("order_id"), "original_reference"
    )


def resolve_backlog(
    backlog: DataFrame, settlements: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return the best available resolution for each line of a re-matched `backlog`, using all `settlements`.

    A line is resolved only once the order it references has arrived. A traced or proposed order is only a
    suggestion, so the line's `days_open` keeps increasing.
    """
    traced = link_refunds(settlements, orders).select(
        *LINEAGE_COLUMNS, col("order_id").alias("traced_order_id")
    )
    proposed = propose_order_matches(settlements, orders).select(
        *LINEAGE_COLUMNS, "proposed_order_id"
    )
    order_id_cols = {
        "ORDER_ARRIVED": "order_id",
        "REFUND_TRACED": "traced_order_id",
        "PROPOSED": "proposed_order_id",
    }
    resolution_cases = (
        when(col(col_name).isNotNull(), status)
        for status, col_name in order_id_cols.items()
    )
    resolution = coalesce(*resolution_cases, lit("OPEN"))
    return (
        backlog.join(traced, list(LINEAGE_COLUMNS), "left")
        .join(proposed, list(LINEAGE_COLUMNS), "left")
        .select(
            *LINEAGE_COLUMNS,
            "reference_clean",
            "is_refund",
            "net_amount",
            resolution.alias("resolution"),
            coalesce(*order_id_cols.values()).alias("order_id"),
            when(col("order_id").isNull(), datediff(lit(as_of), "ingested_at")).alias(
                "days_open"
            ),
        )
    )


def compute_refund_recovery(
    refund_links: DataFrame, orders: DataFrame, clawbacks: DataFrame
) -> DataFrame:
    """Compute refunded, recovered and unrecovered amounts per vendor.

    Refunds without a vendor are grouped under a null `vendor_id`. The shortfall is computed per order, so
    over-recovery on one order never offsets a loss on another.
    """
    refunds_by_order = refund_links.groupBy("order_id").agg(
        count("*").alias("lines"),
        sum_money(F.abs("refund_net_amount")).alias("refunded"),
    )
    clawbacks_by_order = (
        clawbacks.distinct()
        .groupBy("order_id")
        .agg(sum_money("recovered_amount").alias("recovered"))
    )
    shortfall = col("refunded") - null_to_zero("recovered")
    return (
        refunds_by_order.join(clawbacks_by_order, "order_id", "left")
        .join(orders.select("order_id", "vendor_id"), "order_id", "left")
        .groupBy("vendor_id")
        .agg(
            F.sum("lines").alias("refund_lines"),
            sum_money("refunded").alias("refunded_amount"),
            sum_money("recovered").alias("recovered_amount"),
            sum_money(shortfall, where=shortfall > 0).alias("unrecovered_amount"),
        )
    )
