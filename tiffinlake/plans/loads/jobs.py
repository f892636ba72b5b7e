"""Jobs for file ingestion and incremental updates to warehouse tables."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
)

from tiffinlake.loads import ghosting, landing, orders, pings, settlements, vendors
from tiffinlake.operators.events import is_complete_event
from tiffinlake.operators.ghosting import detect_ghosting
from tiffinlake.operators.pings import deduplicate_pings
from tiffinlake.plans.star import AS_OF, StarSchema
from tiffinlake.session import checkpoint
from tiffinlake.sources.feeds import read_feed
from tiffinlake.sources.layout import DRIVER_GHOSTING, GPS_DEDUP, SETTLEMENT_LEDGER
from tiffinlake.sources.warehouse import Warehouse, collect_distinct_partitions


def gps_log_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Ingest hourly JSON ping logs, quarantining malformed lines.

    Reads the landing table in `source`, or the log files in `source` if `from_files` is set.
    """
    return landing.load_file_feed(
        Warehouse(spark, output), landing.PING_LOGS, source, from_files
    )


def settlement_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Ingest settlement CSV files into one raw table, regardless of file name or header layout.

    Reads the landing table in `source`, or the CSV files in `source` if `from_files` is set.
    """
    return landing.load_file_feed(
        Warehouse(spark, output), landing.SETTLEMENT_FEED, source, from_files
    )


def vendor_sheet_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Ingest CSV exports of the vendor sheet as full syncs, keeping manually entered values as strings.

    Reads the landing table in `source`, or the CSV files in `source` if `from_files` is set.
    Each file is a separate sync, except that files in a subfolder are treated as the tabs of one sync.
    """
    return landing.load_file_feed(
        Warehouse(spark, output), landing.VENDOR_SHEET_FEED, source, from_files
    )


def order_dump_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    snapshot_date: date = AS_OF,
) -> DataFrame:
    """Save the order dump in `source` as a dated snapshot and upsert it into the current orders. Run once a day."""
    return orders.load_order_dump(
        Warehouse(spark, output), read_feed(spark, source, "app_orders"), snapshot_date
    )


def gps_late_restatement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    since: datetime = datetime(2025, 3, 7, tzinfo=UTC),
) -> DataFrame:
    """Merge pings ingested from `since` onward into the ping fact in daily batches, and report what each batch added.

    If the ping fact does not exist, it is first bootstrapped from the pings ingested before `since`.
    """
    warehouse = Warehouse(spark, output)
    clean_pings = StarSchema(spark, source).clean_pings
    ingested_at = col("ingested_at")
    ping_table = warehouse.table(GPS_DEDUP)
    if not ping_table.exists():
        ping_table.replace(
            deduplicate_pings(clean_pings.filter(ingested_at < lit(since)))
        )

    recent_pings = checkpoint(clean_pings.filter(ingested_at >= lit(since)))
    reports = []
    for day in sorted(
        collect_distinct_partitions(recent_pings, to_date(ingested_at))
    ) or [since.date()]:
        load_date = to_date(lit(day))
        merge_report = pings.merge_pings(
            warehouse, recent_pings.filter(to_date(ingested_at) == load_date)
        )
        reports.append(merge_report.select(load_date.alias("load_date"), "*"))
    return reduce(DataFrame.unionByName, reports).withColumn(
        "is_late", col("event_date") < col("load_date")
    )


def ghosting_restatement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    since: datetime = datetime(2025, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Restate ghosting verdicts with data ingested from `since` onward, clearing drivers whose pings arrived late.

    If the verdict table does not exist, it is first bootstrapped as of `since`. Verdicts are also updated when
    the dump assigns, changes or removes an order's driver, regardless of when the order was accepted. Returns
    every verdict alongside its previous values.
    """
    warehouse = Warehouse(spark, output)
    star = StarSchema(spark, source)
    is_recent = col("ingested_at") >= lit(since)
    ping_table = warehouse.table(GPS_DEDUP)
    verdict_table = warehouse.table(DRIVER_GHOSTING)
    if not ping_table.exists():
        ping_table.replace(deduplicate_pings(star.clean_pings.filter(~is_recent)))
    if not verdict_table.exists():
        verdict_table.replace(
            detect_ghosting(
                star.accepted_orders.filter(col("accepted_ts") < lit(since)),
                ping_table.read(),
            )
        )
    previous_verdicts = verdict_table.read()

    recent_pings = checkpoint(star.clean_pings.filter(is_recent))
    pings.merge_pings(warehouse, recent_pings)
    ghosting.refresh_ghosting(
        warehouse,
        checkpoint(_find_changed_acceptances(star, previous_verdicts)),
        recent_pings,
    )
    return ghosting.classify_verdict_changes(
        previous_verdicts, warehouse.read(DRIVER_GHOSTING)
    )


def _find_changed_acceptances(star: StarSchema, verdicts: DataFrame) -> DataFrame:
    """Return the earliest logged and the stored acceptance of orders where the dump or log contradicts `verdicts`.

    Each row has the dump's current driver, which may be null. Orders missing from the dump are left unchanged.
    """
    accepted_events = star.feed("order_status_audit").filter(
        is_complete_event() & (col("status") == "ACCEPTED")
    )
    earliest_acceptances = accepted_events.groupBy("order_id").agg(
        F.min("status_ts").alias("logged_ts")
    )
    stored_acceptances = verdicts.select(*ghosting.ACCEPTANCE_COLUMNS).toDF(
        "order_id", "stored_driver_id", "stored_ts"
    )
    current_drivers = star.orders.select("order_id", "driver_id")
    joined = current_drivers.join(earliest_acceptances, "order_id", "left").join(
        stored_acceptances, "order_id", "left"
    )
    changed = joined.filter(
        "driver_id IS DISTINCT FROM stored_driver_id OR logged_ts < stored_ts"
    )
    acceptance_times = array_compact(array("logged_ts", "stored_ts"))
    return changed.select(
        "order_id", "driver_id", explode(acceptance_times).alias("accepted_ts")
    )


def _split_latest_batch(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` by `ingested_at` into the earlier batches and the latest batch."""
    ingested_micros = unix_micros("ingested_at")
    latest_ts = timestamp_micros(lit(df.select(F.max(ingested_micros)).first()[0]))
    return df.filter(col("ingested_at") < latest_ts), df.filter(
        col("ingested_at") == latest_ts
    )


def settlement_load_once(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append settlement files to the ledger, deduplicating lines across renamed, re-sent and overlapping files.

    Loads any backlog as one batch, then appends the latest batch. Returns the full ledger.
    """
    ledger = Warehouse(spark, output).table(SETTLEMENT_LEDGER)
    for batch in _split_latest_batch(
        landing.filter_new_files(read_feed(spark, source, "settlement_lines"), ledger)
    ):
        settlements.append_settlements(ledger, batch)
    return ledger.read()


def vendor_sync_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the latest vendor sheet sync into the vendor dimension and return the affected versions.

    Any syncs that an existing dimension has missed are merged too. If the dimension does not exist,
    it is first bootstrapped from the earlier syncs.
    """
    warehouse = Warehouse(spark, output)
    syncs = StarSchema(spark, source).clean_vendors.filter(col("vendor_id").isNotNull())
    if not warehouse.table(vendors.DIMENSION_TABLE).exists():
        earlier_syncs, syncs = _split_latest_batch(syncs)
        vendors.ensure_dimension(warehouse, earlier_syncs)
    return vendors.merge_syncs(warehouse, syncs)
