"""Helpers for building small test feeds. All rows built by the tests are synthetic."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffinlake.operators.pings import clean_pings, deduplicate_pings
from tiffinlake.sources.feeds import get_feed_path
from tiffinlake.sources.folders import HadoopFolder
from tiffinlake.sources.schemas import FEED_SCHEMAS

# Reference timestamp for test data; falls on a Wednesday.
NOON = datetime(2025, 1, 8, 12, tzinfo=UTC)

_row_number_counter = itertools.count(1)


def minutes_after_noon(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from `NOON`."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def _to_arrow_table(schema: str, records: Iterable[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_cols = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    typed_records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def _build_feed_table(feed_name: str, records: Iterable[dict]) -> pa.Table:
    defaults = {
        "source_file": "made-up",
        "ingested_at": minutes_after_noon(hours=1),
        "created_at": NOON,
    }
    rows = [
        {**defaults, "source_row_number": next(_row_number_counter), **record}
        for record in records
    ]
    return _to_arrow_table(FEED_SCHEMAS[feed_name], rows)


def create_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(
            schema, [dict(zip(columns, record, strict=True)) for record in records]
        )
    )


def feed(
    spark: SparkSession, feed_name: str, records: Iterable[dict] = ()
) -> DataFrame:
    """Create a raw feed DataFrame. Lineage columns and `created_at` get defaults; other missing columns are null."""
    return spark.createDataFrame(_build_feed_table(feed_name, records))


def write_feeds(source_dir: Path, **feeds: Iterable[dict]) -> str:
    """Append one Parquet file to each named feed under `source_dir` and return that directory's path."""
    for feed_name, records in feeds.items():
        feed_dir = Path(get_feed_path(str(source_dir), feed_name))
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _build_feed_table(feed_name, records),
            feed_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(source_dir)


def make_ping(
    sent_at: datetime,
    latitude: object = 2.4,
    longitude: object = 0.01,
    driver_id: int | None = 1,
    **overrides,
) -> dict:
    """Build a raw GPS ping record."""
    coords = {"latitude": latitude, "longitude": longitude}
    coord_strings = {
        axis: None if value is None else str(value) for axis, value in coords.items()
    }
    return {
        "driver_id": driver_id,
        "ping_ts": sent_at.isoformat(),
        **coord_strings,
        **overrides,
    }


def make_ping_fact(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build the ping fact table by cleaning and deduplicating raw ping records."""
    return deduplicate_pings(clean_pings(feed(spark, "gps_pings", records)))


def make_status_event(
    order_id: int | None, status: str | None, status_ts: datetime | None, **overrides
) -> dict:
    """Build an order status log record."""
    return {"order_id": order_id, "status": status, "status_ts": status_ts, **overrides}


def make_settlement_line(reference_id: str | None, amount: object, **overrides) -> dict:
    """Build a raw settlement line with no fee."""
    amounts = {"amount_gross": str(amount), "amount_net": str(amount)}
    return {
        "settlement_date": "2025-01-10",
        "reference_id": reference_id,
        "currency": "XTS",
        **amounts,
        **overrides,
    }


def make_vendor_row(vendor_id: int | None, sync_day: int, **overrides) -> dict:
    """Build a vendor sheet record for the snapshot ingested `sync_day` days after `NOON`."""
    return {
        "vendor_id": vendor_id,
        "commission_rate": "20%",
        "ingested_at": minutes_after_noon(days=sync_day),
        **overrides,
    }


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect `columns` as tuples (scalars for a single column), sorted on `by` or, by default, on `columns`."""
    table = df.orderBy(by or list(columns)).select(*columns).toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, so any previous values are not restored."""
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(monkeypatch, table: str, version: int = 1) -> Iterator[None]:
    """Simulate a job failure after a table version's data files are written but before the version is committed."""
    original_write_text = HadoopFolder.write_text

    def write_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}") and name.endswith(f"{version:08d}.json"):
            raise Stopped(f"Stopped before publishing {table}")
        original_write_text(folder, name, text)

    with monkeypatch.context() as patch:
        patch.setattr(HadoopFolder, "write_text", write_or_fail)
        yield
