"""Resumable jobs that build all staging tables, facts, dimensions, marts and reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tiffinlake.functions.measures import null_to_zero
from tiffinlake.loads import landing
from tiffinlake.operators import (
    events,
    fulfillment,
    ghosting,
    pings,
    pricing,
    quality,
    revenue,
    settlements,
)
from tiffinlake.operators.orders import build_order_fact
from tiffinlake.operators.vendors import apply_scd2_changes
from tiffinlake.plans.star import AS_OF, DUMPED_AT, LandingStarSchema, StarSchema
from tiffinlake.plans.warehouse import reports
from tiffinlake.session import checkpoint, run_in_parallel
from tiffinlake.sources.feeds import (
    CORE_FEEDS,
    validate_feed_schema,
    compute_feeds_fingerprint,
    has_feed,
    read_feed,
)
from tiffinlake.sources.layout import DRIVER_GHOSTING, GPS_CLEAN, GPS_DEDUP, TableLayout
from tiffinlake.sources.schemas import LINEAGE_COLUMNS
from tiffinlake.sources.warehouse import Warehouse

# The grain (unique key columns) of each core table. Clean pings may contain duplicates, so they have no key.
TABLE_GRAINS = {
    "gps_clean": (),
    "gps_dedup": LINEAGE_COLUMNS,
    "settlement_clean": LINEAGE_COLUMNS,
    "settlement_facts": LINEAGE_COLUMNS,
    "vendor_clean": LINEAGE_COLUMNS,
    "vendor_changes": ("vendor_id", "valid_from"),
    "vendor_dimension": ("vendor_id", "valid_from"),
    "order_facts": ("order_id",),
    "order_events_derived": ("order_id", "status"),
    "order_events_audit": events.EVENT_KEY,
    "driver_availability_hourly": ("hour_ts", "driver_id"),
    "driver_ghosting": ("order_id",),
    "driver_scorecard_weekly": ("driver_id", "week_start_date"),
    "order_fulfillment": ("order_id",),
    "order_profitability": ("order_id",),
    "pricing_signals_hourly": ("hour_ts", "neighborhood_canonical"),
}

# The column summed for each table's control total, which is used to reconcile two builds.
CONTROL_COLUMNS = {
    "settlement_facts": "net_amount",
    "vendor_dimension": "commission_rate_decimal",
    "driver_availability_hourly": "ping_count",
    "driver_ghosting": "ping_count",
    "driver_scorecard_weekly": "total_pings",
    "order_profitability": "net_revenue_provisional",
    "pricing_signals_hourly": "active_drivers",
}

# Feeds that can also be ingested from landing files.
FILE_FEEDS = {
    "gps_pings": landing.PING_LOGS,
    "settlement_lines": landing.SETTLEMENT_FEED,
    "vendor_sheet": landing.VENDOR_SHEET_FEED,
}

BUILD_REPORT_TABLE = "build_report"


def warehouse_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dumped_at: datetime = DUMPED_AT,
    rebuild: bool = False,
) -> DataFrame:
    """Build the sixteen core tables from the raw feeds, register them as temp views, and return their row counts.

    The feeds are validated before anything is written. Each table is tagged with a fingerprint of its input,
    so a rerun on unchanged input builds only the tables that an earlier run did not finish, unless `rebuild`
    is set. The `build_report` table also records the number of duplicate keys at each table's grain.
    """
    for feed in CORE_FEEDS:
        validate_feed_schema(spark, source, feed)
    star = StarSchema(spark, source)
    quality.validate_order_dump(star.orders)

    batch_id = f"build/{compute_feeds_fingerprint(spark, source, CORE_FEEDS)}/{dumped_at.isoformat()}"
    warehouse = Warehouse(spark, output, batch=None if rebuild else batch_id)
    return _build_core_and_check_grains(star, warehouse, dumped_at).select(
        "table_name", "row_count"
    )


def warehouse_from_dropped_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    drops: str | None = None,
    start_empty: bool = False,
    dumped_at: datetime = DUMPED_AT,
) -> DataFrame:
    """Ingest ping logs, settlement files and sheet exports, then build the sixteen core tables from all loaded data.

    Files are read from the landing table in `source`, or from the `gps`, `settlement` and `vendor_sheet` subfolders
    of `drops`. Each raw table is seeded from the matching feed, unless `source` lacks it or `start_empty` is set.
    Orders and the status log come from `source`. With no new input, a run builds only the tables that an earlier
    run did not finish. Returns each table's row count and control total.
    """
    app_feeds = [feed for feed in CORE_FEEDS if feed not in FILE_FEEDS]
    for feed in app_feeds:
        validate_feed_schema(spark, source, feed)
    warehouse = Warehouse(spark, output)
    star = LandingStarSchema(warehouse, source)
    quality.validate_order_dump(star.orders)

    def load_raw_table(feed: str, file_feed: landing.FileFeed) -> int:
        if not start_empty and has_feed(spark, source, feed):
            validate_feed_schema(spark, source, feed)
            history_df = read_feed(spark, source, feed)
            layout = file_feed.raw_table
            if file_feed is landing.PING_LOGS:
                # Skip the shuffle: the feed is in arrival order, which closely follows event date.
                history_df = pings.parse_pings(history_df)
                layout = replace(layout, gather=False)
            landing.append_new_files(warehouse.table(layout), history_df)
        landing.load_file_feed(
            warehouse,
            file_feed,
            f"{drops}/{file_feed.name}" if drops else source,
            bool(drops),
        )
        return warehouse.table(file_feed.raw_table).version()

    versions = run_in_parallel(
        spark, *(partial(load_raw_table, *feed) for feed in FILE_FEEDS.items())
    )
    batch_id = f"build/{versions}/{compute_feeds_fingerprint(spark, source, app_feeds)}/{dumped_at.isoformat()}"
    _build_core_and_check_grains(star, warehouse.for_batch(batch_id), dumped_at)
    control_columns = {name: CONTROL_COLUMNS.get(name) for name in TABLE_GRAINS}
    return _compute_table_control_totals(
        warehouse, control_columns, "decimal(38,6)"
    ).withColumnRenamed("name", "table_name")


def warehouse_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF,
    dumped_at: datetime = DUMPED_AT,
) -> DataFrame:
    """Publish the business reports and standard metrics, computed only from warehouse tables.

    An existing warehouse is not rebuilt. The additional facts and dimensions that reports need are written once per
    build, and only that step reads the feeds in `source`. Returns each report's row count and control total.
    """
    warehouse = Warehouse(spark, output)
    if not warehouse.table(BUILD_REPORT_TABLE).exists():
        warehouse_build(spark, source, warehouse.path, dumped_at=dumped_at)
    reports.write_report_inputs(
        warehouse.for_batch(f"inputs/{warehouse.table(BUILD_REPORT_TABLE).version()}"),
        source,
    )
    control_columns = reports.publish_reports(warehouse, as_of)
    return _compute_table_control_totals(
        warehouse, control_columns, "decimal(38,4)"
    ).withColumnRenamed("name", "report_name")


def _compute_table_control_totals(
    warehouse: Warehouse, control_columns: dict[str, str | None], total_type: str
) -> DataFrame:
    """Return each table's `row_count` and the sum of its control column, if it has one."""

    def compute_totals(name: str, column: str | None) -> DataFrame:
        total = (
            (null_to_zero(F.sum(column)) if column else lit(None))
            .cast(total_type)
            .alias("control_total")
        )
        return warehouse.read(name).agg(
            lit(name).alias("name"), count("*").alias("row_count"), total
        )

    return reduce(
        DataFrame.unionByName,
        (compute_totals(*item) for item in control_columns.items()),
    )


def _build_core_and_check_grains(
    star: StarSchema, warehouse: Warehouse, dumped_at: datetime
) -> DataFrame:
    """Write the core tables, register them as temp views, and publish and return their row and duplicate key counts."""
    tables = _build_tables(star, warehouse, dumped_at)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    count_dfs = [
        quality.count_rows_and_duplicate_keys(tables[name], grain).select(
            lit(name).alias("table_name"), "*"
        )
        for name, grain in TABLE_GRAINS.items()
    ]
    return warehouse.publish(
        BUILD_REPORT_TABLE, reduce(DataFrame.unionByName, count_dfs)
    )


def _build_tables(
    star: StarSchema, warehouse: Warehouse, dumped_at: datetime
) -> dict[str, DataFrame]:
    """Build each table from its materialized upstream tables, running independent subject areas in parallel."""
    tables: dict[str, DataFrame] = {}

    def write_table(layout: TableLayout | str, df: DataFrame) -> DataFrame:
        table = warehouse.table(layout).replace(df)
        return tables.setdefault(table.layout.name, table.read())

    def build_ping_tables() -> None:
        write_table(
            GPS_DEDUP, pings.deduplicate_pings(write_table(GPS_CLEAN, star.clean_pings))
        )

    def build_order_and_finance_tables() -> None:
        orders_df = write_table("order_facts", build_order_fact(star.orders, dumped_at))
        write_table("order_events_derived", events.derive_milestone_events(orders_df))
        clean_df = write_table("settlement_clean", star.clean_settlements)
        matched_df = write_table(
            "settlement_facts", settlements.match_settlements(clean_df, orders_df)
        )
        write_table(
            "order_profitability",
            revenue.build_profitability_mart(orders_df, matched_df),
        )

    def build_vendor_and_event_tables() -> None:
        write_table("vendor_clean", star.clean_vendors.drop("go_live_date"))
        # The dimension needs the go-live dates, which the staging tables do not keep.
        changes_df = checkpoint(star.vendor_changes)
        write_table("vendor_changes", changes_df.drop("go_live_date"))
        dimension_df = apply_scd2_changes(changes_df)
        quality.validate_vendor_dimension(dimension_df)
        write_table("vendor_dimension", dimension_df)
        write_table("order_events_audit", star.events)

    def build_ghosting_table() -> None:
        accepted_df = ghosting.accepted_orders(
            tables["order_facts"], tables["order_events_audit"]
        )
        write_table(
            DRIVER_GHOSTING, ghosting.detect_ghosting(accepted_df, tables["gps_dedup"])
        )

    def build_pricing_tables() -> None:
        availability_df = write_table(
            "driver_availability_hourly",
            pings.compute_hourly_availability(tables["gps_dedup"]),
        )
        input_dfs = (
            tables[name]
            for name in ("order_facts", "order_events_audit", "vendor_dimension")
        )
        demand_df = pricing.compute_hourly_demand(
            write_table(
                "order_fulfillment", fulfillment.build_fulfillment_mart(*input_dfs)
            )
        )
        write_table(
            "pricing_signals_hourly",
            pricing.compute_surge_signals(
                demand_df, pricing.compute_platform_supply(availability_df)
            ),
        )

    run_in_parallel(
        star.spark,
        build_ping_tables,
        build_order_and_finance_tables,
        build_vendor_and_event_tables,
    )
    run_in_parallel(star.spark, build_ghosting_table, build_pricing_tables)
    scorecard_df = ghosting.build_weekly_scorecard(
        tables["driver_availability_hourly"], tables["driver_ghosting"]
    )
    write_table("driver_scorecard_weekly", scorecard_df)
    return tables
