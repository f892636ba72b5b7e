"""Load settlement files idempotently: each line counts once, even if files are renamed, re-sent or split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tiffinlake.loads.upsert import add_missing, upsert
from tiffinlake.operators.refunds import resolve_backlog
from tiffinlake.operators.revenue import sum_settlements_by_order
from tiffinlake.operators.settlements import (
    LINE_DEDUP_KEY,
    clean_settlements,
    deduplicate_settlement_lines,
    match_settlements,
)
from tiffinlake.session import checkpoint
from tiffinlake.sources.layout import (
    LIVE_BOOKED_SETTLEMENTS,
    LIVE_ORDER_SETTLEMENTS,
    LIVE_SETTLEMENT_LEDGER,
    UNMATCHED_SETTLEMENTS,
)
from tiffinlake.sources.schemas import LINEAGE_COLUMNS
from tiffinlake.sources.warehouse import Table, Warehouse


def append_settlements(ledger: Table, raw_lines: DataFrame) -> DataFrame:
    """Append and return the lines that are not already in `ledger`. `raw_lines` must contain complete files.

    The ledger is partitioned by the week stated on each line, so only the weeks present in the files are scanned.
    """
    lines = deduplicate_settlement_lines(raw_lines)
    if ledger.exists():
        # Wrap the key in a struct to make the comparison null-safe.
        dedup_key = struct(*LINE_DEDUP_KEY)
        existing_keys = ledger.read(ledger.partitions_of(raw_lines)).select(
            dedup_key.alias("stored")
        )
        lines = lines.join(existing_keys, dedup_key == col("stored"), "anti")
    lines = checkpoint(lines)
    ledger.append(lines)
    return lines


def post_settlement_files(
    warehouse: Warehouse, raw_lines: DataFrame, orders: DataFrame
) -> None:
    """Post new settlement lines to their order totals, and add unmatched lines to the backlog.

    The warehouse must be bound to a batch, so that a retry after a failure treats the same lines as new.
    """
    new_lines = append_settlements(warehouse.table(LIVE_SETTLEMENT_LEDGER), raw_lines)
    matched = checkpoint(match_settlements(clean_settlements(new_lines), orders))
    _upsert_matched_lines(warehouse, matched.filter(col("order_id").isNotNull()))
    upsert(
        warehouse.table(UNMATCHED_SETTLEMENTS),
        matched.filter(col("order_id").isNull()),
        add_missing,
    )


def post_backlog_matches(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Post the backlog lines that now match an order. Return the full prior backlog with updated match results."""
    backlog = warehouse.table(UNMATCHED_SETTLEMENTS)
    rematched = checkpoint(
        match_settlements(backlog.read().drop("order_id", "app_total_amount"), orders)
    )
    newly_matched = rematched.filter(col("order_id").isNotNull())
    if weeks := backlog.partitions_of(newly_matched):
        _upsert_matched_lines(warehouse, newly_matched)
        backlog.replace_partitions(
            backlog.read(weeks).join(newly_matched, list(LINEAGE_COLUMNS), "anti"),
            weeks,
        )
    return rematched


def reconcile_backlog(
    warehouse: Warehouse, orders: DataFrame, as_of: date
) -> DataFrame:
    """Post the backlog lines that now match an order, and return every backlog line with its `resolution`."""
    backlog = post_backlog_matches(warehouse, orders)
    ledger = checkpoint(
        match_settlements(
            clean_settlements(warehouse.read(LIVE_SETTLEMENT_LEDGER)), orders
        )
    )
    return resolve_backlog(backlog, ledger, orders, as_of)


def _upsert_matched_lines(warehouse: Warehouse, matched: DataFrame) -> None:
    """Upsert matched lines and recompute the affected order totals, so that posting is idempotent."""
    booked_table = warehouse.table(LIVE_BOOKED_SETTLEMENTS)
    partitions = upsert(
        booked_table,
        matched.select("order_id", "is_refund", "net_amount", *LINEAGE_COLUMNS),
        add_missing,
    )
    totals = sum_settlements_by_order(booked_table.read(partitions)).drop(
        "refund_settlement_lines", "non_refund_settlement_lines"
    )
    warehouse.table(LIVE_ORDER_SETTLEMENTS).replace_partitions(totals, partitions)
