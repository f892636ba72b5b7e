"""Star schema definition: the facts, dimensions and marts derived from the raw feeds, and their table names."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffinlake.operators import (
    areas,
    customers,
    events,
    fulfillment,
    ghosting,
    pings,
    refunds,
    revenue,
    settlements,
)
from tiffinlake.operators import vendors as vendor_steps
from tiffinlake.operators.dispatch import build_assignment_facts
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.orders import order_headers
from tiffinlake.session import checkpoint
from tiffinlake.sources.feeds import CORE_FEEDS, has_feed, read_feed
from tiffinlake.sources.layout import RAW_PINGS, RAW_SETTLEMENTS, RAW_VENDOR_SHEET
from tiffinlake.sources.warehouse import Warehouse

# Default timestamp of the order dump, which jobs can override. Its date is the as-of date for reports.
DUMPED_AT = datetime(2025, 3, 10, 2, tzinfo=UTC)
AS_OF: date = DUMPED_AT.date()

# Maps feeds that need no cleaning to their equivalent warehouse tables.
FEED_TO_STORED_TABLE = {
    "app_orders": "order_headers",
    "app_customers": "customer_dimension",
    "assignment_attempts": "driver_assignment_facts",
    "driver_payouts": "payout_facts",
    "refund_clawbacks": "clawback_facts",
    "geo_areas": "geo_area_dimension",
}


def _stored_table_property(
    table_name: str,
) -> Callable[[Callable[[StarSchema], DataFrame]], cached_property]:
    """Create a cached property that reads `table_name` if the source has it, and derives the table otherwise."""

    def decorator(derive: Callable[[StarSchema], DataFrame]) -> cached_property:
        @wraps(derive)
        def read_or_derive(star: StarSchema) -> DataFrame:
            return (
                Warehouse(star.spark, star.source).read(table_name)
                if star.stores(table_name)
                else derive(star)
            )

        return cached_property(read_or_derive)

    return decorator


class StarSchema:
    """Exposes the core tables as DataFrames from a `source` containing either raw feeds or a built warehouse.

    With raw feeds, tables are derived and each report reads only the columns it needs. With a warehouse, stored
    tables are read directly, so cleaning is not repeated.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self.spark = spark
        self.source = source
        self._has_feeds = any(has_feed(spark, source, feed) for feed in CORE_FEEDS)

    def stores(self, name: str) -> bool:
        """Return whether the source is a warehouse that contains the table."""
        return (
            not self._has_feeds
            and Warehouse(self.spark, self.source).table(name).exists()
        )

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed with its declared schema, or its equivalent warehouse table."""
        if name in FEED_TO_STORED_TABLE and self.stores(FEED_TO_STORED_TABLE[name]):
            return Warehouse(self.spark, self.source).read(FEED_TO_STORED_TABLE[name])
        return read_feed(self.spark, self.source, name)

    @_stored_table_property("gps_clean")
    def clean_pings(self) -> DataFrame:
        """Typed pings, including duplicates from retries."""
        return pings.clean_pings(self.feed("gps_pings"))

    @_stored_table_property("gps_dedup")
    def pings(self) -> DataFrame:
        """The deduplicated ping fact."""
        return pings.deduplicate_pings(self.clean_pings)

    def tracks(self, slice_duration: timedelta) -> DataFrame:
        """Return the same rows as `pings`, for steps that partition by driver and time slices of `slice_duration`."""
        return (
            self.pings
            if self.stores("gps_dedup")
            else pings.deduplicate_pings(self.clean_pings, slices=slice_duration)
        )

    @_stored_table_property("driver_availability_hourly")
    def availability(self) -> DataFrame:
        """Hourly availability per driver."""
        return pings.compute_hourly_availability(
            pings.get_distinct_ping_keys(self.clean_pings)
        )

    @cached_property
    def orders(self) -> DataFrame:
        """All order dump columns, renamed to match the order fact."""
        return order_headers(self.feed("app_orders"))

    @_stored_table_property("order_events_audit")
    def events(self) -> DataFrame:
        """The status event fact, deduplicated from the status log."""
        return events.deduplicate_logged_events(self.feed("order_status_audit"))

    @cached_property
    def accepted_orders(self) -> DataFrame:
        """Orders accepted by a driver, with vendor ID and acceptance time."""
        return ghosting.accepted_orders(self.orders, self.events, "vendor_id")

    @_stored_table_property("driver_ghosting")
    def ghosting(self) -> DataFrame:
        """The ghosting verdict for each accepted order."""
        return ghosting.detect_ghosting(self.accepted_orders, self.pings)

    @_stored_table_property("driver_assignment_facts")
    def assignments(self) -> DataFrame:
        """The driver assignment (dispatch) fact."""
        tracks = self.tracks(ghosting.DEFAULT_GHOSTING_RULE.window)
        return build_assignment_facts(
            self.feed("assignment_attempts"), tracks, self.events
        )

    @cached_property
    def staged_orders(self) -> DataFrame:
        """`orders` enriched with preparation time, driver wait and post-preparation cancellation."""
        return fulfillment.with_stage_times(self.orders, self.events)

    @cached_property
    def clean_vendors(self) -> DataFrame:
        """Standardized rows from every vendor sheet sync."""
        return vendor_steps.clean_vendors(self.feed("vendor_sheet"))

    @cached_property
    def vendor_changes(self) -> DataFrame:
        """Vendor inserts, updates and deletes between consecutive syncs."""
        return vendor_steps.detect_changes(self.clean_vendors)

    @_stored_table_property("vendor_dimension")
    def vendors(self) -> DataFrame:
        """The SCD Type 2 vendor dimension."""
        return vendor_steps.apply_scd2_changes(self.vendor_changes)

    @cached_property
    def pickups(self) -> DataFrame:
        """Each vendor's pickup location."""
        return vendor_steps.get_pickup_positions(self.feed("vendor_sheet"))

    @cached_property
    def vendor_areas(self) -> DataFrame:
        """Each vendor's curated area."""
        return areas.vendor_areas(
            self.vendors, areas.build_spelling_mapping(self.feed("geo_areas"))
        )

    def with_vendor_area(self, df: DataFrame, column: str) -> DataFrame:
        """Add `column` from `vendor_areas` to `df`, joining on `vendor_id`."""
        return join_lookup(
            df, self.vendor_areas.select("vendor_id", column), ["vendor_id"]
        )

    @_stored_table_property("customer_dimension")
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return customers.build_customer_dimension(
            self.feed("app_customers"), self.orders
        )

    @_stored_table_property("order_fulfillment")
    def fulfillment(self) -> DataFrame:
        """The fulfillment mart: timing, neighborhood and cuisine per order."""
        return fulfillment.build_fulfillment_mart(
            self.orders, self.events, self.vendors
        )

    @_stored_table_property("settlement_clean")
    def clean_settlements(self) -> DataFrame:
        """Typed settlement lines."""
        return settlements.clean_settlements(self.feed("settlement_lines"))

    @_stored_table_property("settlement_facts")
    def settlements(self) -> DataFrame:
        """The settlement fact: every line, matched to its order where possible."""
        return settlements.match_settlements(self.clean_settlements, self.orders)

    @_stored_table_property("settlement_facts")
    def reusable_settlements(self) -> DataFrame:
        """`settlements`, materialized to avoid recomputation in steps that read it several times."""
        return checkpoint(self.settlements)

    @cached_property
    def unique_settlements(self) -> DataFrame:
        """The checkpointed settlement fact, excluding duplicate lines from re-sent files."""
        lines = settlements.clean_settlements(
            settlements.deduplicate_settlement_lines(self.feed("settlement_lines"))
        )
        return checkpoint(settlements.match_settlements(lines, self.orders))

    @_stored_table_property("refund_facts")
    def refunds(self) -> DataFrame:
        """Refund lines linked to their original payments."""
        return refunds.link_refunds(self.reusable_settlements, self.orders)

    @_stored_table_property("order_profitability")
    def profitability(self) -> DataFrame:
        """The profitability mart: app price versus settled amount per order."""
        return revenue.build_profitability_mart(self.orders, self.settlements)

    @cached_property
    def net_revenue(self) -> DataFrame:
        """Revenue per order, net of refunds and driver payouts."""
        return revenue.net_revenue(self.profitability, self.feed("driver_payouts"))


class LandingStarSchema(StarSchema):
    """A star schema that reads file-based feeds from a warehouse's raw tables and all other feeds from `source`."""

    def __init__(self, warehouse: Warehouse, source: str) -> None:
        super().__init__(warehouse.spark, source)
        self._warehouse = warehouse

    def feed(self, name: str) -> DataFrame:
        """Read the feed's raw table, falling back to `source` for feeds that are not file-based."""
        raw_table = {
            "settlement_lines": RAW_SETTLEMENTS,
            "vendor_sheet": RAW_VENDOR_SHEET,
        }.get(name)
        return self._warehouse.read(raw_table) if raw_table else super().feed(name)

    @cached_property
    def clean_pings(self) -> DataFrame:
        """Raw pings with a non-null timestamp. Columns were already cast during ingestion."""
        return (
            self._warehouse.read(RAW_PINGS)
            .filter(col("ping_ts").isNotNull())
            .select(*pings.CLEAN_COLUMNS)
        )
