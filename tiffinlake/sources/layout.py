"""Layouts of the partitioned tables. Unpartitioned tables need only a name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod, to_date

from tiffinlake.functions.text import parse_date
from tiffinlake.functions.time import week_start

# The partition column of tables with a `grain`. It appears only in partition paths and is hidden from readers.
DERIVED_PARTITION_COLUMN = "_part"

# Orders updated together were created around the same time, so they fall into a few ID ranges. Range numbers wrap
# modulo NUM_ID_RANGES, which caps the partition count even if IDs are sparse.
IDS_PER_RANGE = 10_000
NUM_ID_RANGES = 50_000


@dataclass(frozen=True)
class TableLayout:
    """A table's name and partitioning: by the column `by`, or by the `grain` transform of that column.

    Before a write, a rebalance shuffle compacts each small partition into one file and splits each large one across
    tasks. Disable `gather` to skip the shuffle when rows are already roughly sorted by partition.
    """

    name: str
    by: str | None = None
    grain: Callable[[Column], Column] | None = None
    gather: bool = True

    @property
    def partition_column(self) -> str | None:
        """The column name used in partition paths."""
        return DERIVED_PARTITION_COLUMN if self.grain else self.by

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return self.grain(col(self.by)) if self.grain else col(self.by)


def partitioned_by_day(name: str, timestamp_column: str) -> TableLayout:
    """Return a layout partitioned by the date of `timestamp_column`, for lookups by time."""
    return TableLayout(name, timestamp_column, to_date)


def partitioned_by_order(name: str) -> TableLayout:
    """Return a layout partitioned by order ID range. IDs are immutable, so a batch's IDs can prune partitions."""
    return TableLayout(
        name,
        "order_id",
        lambda order_id: pmod(floor(order_id / IDS_PER_RANGE), lit(NUM_ID_RANGES)),
    )


def partitioned_by_arrival(name: str) -> TableLayout:
    """Return a layout partitioned by ingestion week, for rows appended in arrival order."""
    return TableLayout(name, "ingested_at", week_start, gather=False)


def _partitioned_by_settlement_week(name: str) -> TableLayout:
    return TableLayout(
        name, "settlement_date", lambda raw_date: week_start(parse_date(raw_date))
    )


# Pings make up nearly all the data and are partitioned by day.
GPS_CLEAN = TableLayout("gps_clean", "event_date", gather=False)
GPS_DEDUP = TableLayout("gps_dedup", "event_date", gather=False)
GPS_AUDIT = TableLayout("gps_audit", "event_date", gather=False)
RAW_PINGS = TableLayout("raw_pings", "event_date")
LIVE_GPS_CLEAN = TableLayout("live_gps_clean", "event_date", gather=False)
LIVE_GPS_DEDUP = TableLayout("live_gps_dedup", "event_date", gather=False)
LIVE_GPS_MERGED_EARLY = TableLayout("live_gps_merged_early", "event_date", gather=False)
LIVE_GHOSTING_PINGS = TableLayout("live_ghosting_pings", "event_date")

RAW_SETTLEMENTS = partitioned_by_arrival("raw_settlements")
RAW_VENDOR_SHEET = partitioned_by_arrival("raw_vendor_sheet")
ORDER_SNAPSHOTS = TableLayout("order_snapshots", "source_snapshot_date")

# Smaller tables that loads query or upsert into.
DRIVER_GHOSTING = partitioned_by_day("driver_ghosting", "accepted_ts")
ORDER_EVENTS = partitioned_by_day("order_events", "status_ts")
SETTLEMENT_LEDGER = _partitioned_by_settlement_week("settlement_ledger")
LIVE_AVAILABILITY = partitioned_by_day("live_driver_availability", "hour_ts")
LIVE_SESSIONS = partitioned_by_day("live_driver_sessions", "session_end")
LIVE_ORDER_STATE = partitioned_by_order("live_order_state")
LIVE_DELIVERY_WARNINGS = partitioned_by_order("live_delivery_warnings")
LIVE_SETTLEMENT_LEDGER = _partitioned_by_settlement_week("live_settlement_ledger")
LIVE_BOOKED_SETTLEMENTS = partitioned_by_order("live_booked_settlements")
LIVE_ORDER_SETTLEMENTS = partitioned_by_order("live_order_settlements")
LIVE_GHOSTING_ACCEPTANCES = partitioned_by_order("live_ghosting_acceptances")
LIVE_GHOSTING_ACCEPTANCES_BY_DAY = partitioned_by_day(
    "live_ghosting_acceptances_by_day", "accepted_ts"
)
LIVE_GHOSTING_ALERTS = partitioned_by_order("live_ghosting_alerts")
LIVE_PRICING_ORDERS = partitioned_by_order("live_pricing_orders")
LIVE_PRICING_ORDERS_BY_DAY = partitioned_by_day(
    "live_pricing_orders_by_day", "placed_ts"
)
LIVE_PRICING_DRIVER_HOURS = partitioned_by_day("live_pricing_driver_hours", "hour_ts")
LIVE_PRICING_SIGNALS = partitioned_by_day("live_pricing_signals", "hour_ts")

# Quarantine tables for rows that a stream or load cannot process.
INCOMPLETE_EVENTS = partitioned_by_arrival("order_events_incomplete")
REJECTED_VENDOR_ROWS = partitioned_by_arrival("vendor_rows_refused")
UNMATCHED_SETTLEMENTS = partitioned_by_arrival("live_unmatched_settlements")
OUT_OF_ORDER_PINGS = partitioned_by_arrival("live_gps_untimely")
AVAILABILITY_MISSED_PINGS = partitioned_by_arrival("live_driver_availability_missed")
SESSIONS_MISSED_PINGS = partitioned_by_arrival("live_driver_sessions_missed")
