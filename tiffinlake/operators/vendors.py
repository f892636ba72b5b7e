"""Build an SCD Type 2 dimension from the manually edited vendor sheet, tracking updates and deletions.

A sync is the set of rows with the same `ingested_at`. Each sync is a full snapshot of the sheet, so a vendor
missing from it is treated as deleted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    lower,
    max_by,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    struct,
    to_date,
    translate,
    trim,
    when,
    xxhash64,
)

from tiffinlake.functions.keys import hash_key, key_text
from tiffinlake.functions.measures import sum_money
from tiffinlake.functions.text import trim_to_null
from tiffinlake.sources.schemas import LINEAGE_COLUMNS

RATE_TYPE = "decimal(9,6)"

VENDOR_ATTRIBUTES = (
    "vendor_name",
    "cuisine_type",
    "commission_rate_decimal",
    "neighborhood_raw",
    "neighborhood_canonical",
)
_LISTING_COLUMNS = (*VENDOR_ATTRIBUTES, "go_live_date")

# Columns hashed for change detection, in hashing order.
_HASH_COLUMNS = (
    "vendor_id",
    "vendor_name",
    "cuisine_type",
    "commission_rate_decimal",
    "neighborhood_canonical",
    "neighborhood_raw",
)

# English number words: zero to nineteen, and the tens from twenty.
_SMALL_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten "
    "eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
).split()
_TENS_WORDS = "twenty thirty forty fifty sixty seventy eighty ninety".split()


def normalize_neighborhood(text: Column) -> Column:
    """Normalize a free-text neighborhood to lowercase ASCII letters, digits and spaces. Never returns null."""
    return coalesce(lower(regexp_replace(trim(text), "[^A-Za-z0-9 ]+", "")), lit(""))


def _percent_to_fraction(percent: Column) -> Column:
    return (percent * lit(Decimal("0.01"))).cast(RATE_TYPE)


def commission_rate(text: Column) -> Column:
    """Parse a commission rate as a fraction. Bare numbers above 1 are percentages, so '20%', '20' and '0.2' are equal."""
    is_bare_number = text.rlike(r"^ *\d+(\.\d+)? *\z")
    is_fraction = is_bare_number & (text.try_cast("decimal(38,36)") <= 1)
    signed_number = regexp_substr(replace(text, lit("%")), lit(r"^ *[+-]?[\d.]+ *\z"))
    percent = signed_number.try_cast("decimal(9,4)")
    return when(is_fraction, text.try_cast(RATE_TYPE)).when(
        is_bare_number | text.contains("%"), _percent_to_fraction(percent)
    )


def clean_vendors(sheet: DataFrame) -> DataFrame:
    """Standardize each row of the vendor sheet. `go_live_date` is null for exports that lack the column."""
    go_live_date = (
        col("go_live_date")
        if "go_live_date" in sheet.columns
        else lit(None).cast("date")
    )
    return sheet.select(
        "vendor_id",
        trim_to_null("vendor_name").alias("vendor_name"),
        trim_to_null("cuisine_type").alias("cuisine_type"),
        commission_rate(col("commission_rate")).alias("commission_rate_decimal"),
        col("neighborhood").alias("neighborhood_raw"),
        normalize_neighborhood(col("neighborhood")).alias("neighborhood_canonical"),
        go_live_date.alias("go_live_date"),
        col("updated_at").alias("source_updated_at"),
        *LINEAGE_COLUMNS,
    )


def _parse_number_words(text: Column) -> Column:
    """Parse lowercase English number words as an integer from 0 to 99, or null if unrecognized."""
    number_words = [
        *_SMALL_NUMBER_WORDS,
        *(
            f"{tens} {unit}".strip()
            for tens in _TENS_WORDS
            for unit in ["", *_SMALL_NUMBER_WORDS[1:10]]
        ),
    ]
    position = array_position(lit(number_words), translate(text, "-", " "))
    return nullif(position, lit(0)) - 1


def recover_commissions(sheet: DataFrame) -> DataFrame:
    """Parse each row's commission rate, including spelled-out rates, and record how it was parsed in `rate_source`."""
    raw_rate = col("commission_rate")
    words = regexp_replace(lower(trim(raw_rate)), r" percent\z", "")
    rates = sheet.withColumns(
        {
            "numeric": commission_rate(raw_rate),
            "spelled": _percent_to_fraction(_parse_number_words(words)),
        }
    )
    rate_source = (
        when(col("numeric").isNotNull(), "NUMERIC")
        .when(col("spelled").isNotNull(), "WORD")
        .when(trim_to_null(raw_rate).isNull(), "MISSING")
        .otherwise("UNREADABLE")
    )
    return rates.select(
        *LINEAGE_COLUMNS,
        "vendor_id",
        raw_rate,
        coalesce("numeric", "spelled").alias("commission_rate_decimal"),
        rate_source.alias("rate_source"),
    )


def _deduplicate_listings(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per vendor and sync, keeping the most recently updated row."""
    latest = F.max(
        struct(
            "source_updated_at", "source_row_number", "source_file", *_LISTING_COLUMNS
        )
    )
    return (
        snapshots.groupBy("vendor_id", col("ingested_at").alias("valid_from"))
        .agg(*(latest[name].alias(name) for name in _LISTING_COLUMNS))
        .withColumn(
            "source_row_hash",
            hash_key(*(key_text(col(name)) for name in _HASH_COLUMNS)),
        )
    )


def _build_sync_schedule(snapshots: DataFrame) -> DataFrame:
    """Pair each sync timestamp with the next. They fit in one array: a sync every 15 minutes adds 35,000 a year."""
    sync_times = snapshots.agg(array_sort(collect_set("ingested_at")).alias("times"))
    pairs = arrays_zip("times", F.slice("times", 2, size("times")))
    return sync_times.select(inline(pairs).alias("valid_from", "due_again"))


def detect_changes(
    snapshots: DataFrame, dimension: DataFrame | None = None
) -> DataFrame:
    """Return the NEW, CHANGED and DEACTIVATED vendor versions in `snapshots`, with their `go_live_date`.

    Syncs are applied chronologically to `dimension`, which must predate all of them, or to an empty dimension
    if it is omitted. All syncs are processed in a single pass: each listing carries the next sync's timestamp
    (`due_again`), and a vendor with no listing in that sync is treated as deleted at that time.
    """
    valid_rows = snapshots.filter(col("vendor_id").isNotNull())
    states = (
        _deduplicate_listings(valid_rows)
        .join(_build_sync_schedule(valid_rows), "valid_from")
        .withColumn("is_stored", lit(False))
    )
    if dimension is not None:
        first_sync = valid_rows.select(F.min("ingested_at")).scalar()
        existing = get_current_vendors(
            dimension, "valid_from", "source_row_hash", "is_active"
        ).withColumns(
            {"due_again": when(col("is_active"), first_sync), "is_stored": lit(True)}
        )
        states = states.unionByName(
            existing.drop("is_active"), allowMissingColumns=True
        )

    vendor_window = Window.partitionBy("vendor_id").orderBy("valid_from")
    previous_hash = lag("source_row_hash").over(vendor_window)
    in_previous_sync = (
        lag("due_again").over(vendor_window).eqNullSafe(col("valid_from"))
    )
    is_unchanged = col("is_stored") | (
        in_previous_sync & (previous_hash == col("source_row_hash"))
    )
    missing_from_next_sync = col("due_again").isNotNull() & ~lead("valid_from").over(
        vendor_window
    ).eqNullSafe(col("due_again"))
    change_types = array(
        when(is_unchanged, None)
        .when(previous_hash.isNull(), "NEW")
        .otherwise("CHANGED"),
        when(missing_from_next_sync, "DEACTIVATED"),
    )
    changes = (
        states.withColumn("change_types", change_types)
        .withColumn("change_type", explode("change_types"))
        .filter(col("change_type").isNotNull())
    )

    is_active = col("change_type") != "DEACTIVATED"
    deletion_hash = hash_key("vendor_id", "change_type")
    return changes.select(
        "vendor_id",
        *(when(is_active, col(name)).alias(name) for name in _LISTING_COLUMNS),
        when(is_active, col("valid_from"))
        .otherwise(col("due_again"))
        .alias("valid_from"),
        is_active.alias("is_active"),
        when(is_active, col("source_row_hash"))
        .otherwise(deletion_hash)
        .alias("source_row_hash"),
        "change_type",
    )


def apply_scd2_changes(
    changes: DataFrame, dimension: DataFrame | None = None
) -> DataFrame:
    """Apply `changes` to the dimension. Each version is valid from `valid_from` until the next one starts (exclusive).

    The surrogate key `vendor_sk` hashes `vendor_id` and `valid_from`, so it is stable across rebuilds and merges.
    """
    versions = (
        changes
        if dimension is None
        else changes.unionByName(dimension, allowMissingColumns=True)
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("vendor_id").orderBy("valid_from")
    )
    return versions.select(
        xxhash64("vendor_id", "valid_from").alias("vendor_sk"),
        "vendor_id",
        *VENDOR_ATTRIBUTES,
        "go_live_date",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "is_active",
        col("valid_from").alias("ingested_at"),
        "source_row_hash",
    )


def get_current_vendors(dimension: DataFrame, *attributes: str) -> DataFrame:
    """Return the current version of each vendor with the requested attributes."""
    return dimension.filter("is_current").select("vendor_id", *attributes)


def join_vendors_as_of(
    facts: DataFrame, dimension: DataFrame, timestamp_col: str, *attributes: str
) -> DataFrame:
    """Add `valid_from` and the requested attributes of the vendor version in effect at each fact's `timestamp_col`.

    Versions are first expanded to the days on which their vendor has facts. Including the day in the join key
    limits each fact's comparisons to that day's versions and reduces skew from high-volume vendors.
    """
    dated_facts = facts.withColumn("day", to_date(timestamp_col))
    versions = dimension.select("vendor_id", "valid_from", "valid_to", *attributes)
    overlaps_day = col("day").between(
        to_date("valid_from"), coalesce(to_date("valid_to"), "day")
    )
    daily_versions = (
        dated_facts.select("vendor_id", "day")
        .distinct()
        .join(versions, "vendor_id")
        .filter(overlaps_day)
        .withColumnsRenamed({"vendor_id": "version_vendor_id", "day": "version_day"})
    )
    join_conditions = [
        col("vendor_id") == col("version_vendor_id"),
        col("day") == col("version_day"),
        col("valid_from") <= col(timestamp_col),
        col("valid_to").isNull() | (col(timestamp_col) < col("valid_to")),
    ]
    return dated_facts.join(daily_versions, join_conditions, "left").select(
        *facts.columns, "valid_from", *attributes
    )


def find_suspect_deletions(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find periods in which a vendor was missing from the sheet but still had delivered orders."""
    deletions = dimension.filter(~col("is_active")).withColumn(
        "restored_at", col("valid_to")
    )
    return (
        join_vendors_as_of(
            orders.filter(col("delivered_at").isNotNull()),
            deletions,
            "created_at",
            "restored_at",
        )
        .filter(col("valid_from").isNotNull())
        .groupBy("vendor_id", col("valid_from").alias("deleted_at"), "restored_at")
        .agg(
            count("*").alias("delivered_orders"),
            sum_money("order_value_app").alias("order_value"),
            F.max("created_at").alias("last_order_at"),
        )
    )


def get_pickup_positions(sheet: DataFrame) -> DataFrame:
    """Return each vendor's `pickup` location from the latest sheet row that has both coordinates."""
    pickup = struct(
        *(
            col(f"pickup_{axis}").cast("double").alias(axis)
            for axis in ("latitude", "longitude")
        )
    )
    return (
        sheet.dropna(subset=["vendor_id", "pickup_latitude", "pickup_longitude"])
        .groupBy("vendor_id")
        .agg(
            max_by(
                pickup, struct("ingested_at", "source_row_number", "source_file")
            ).alias("pickup")
        )
    )
