"""Clean and deduplicate GPS pings, and compute the rollups that depend only on pings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    to_date,
    when,
    xxhash64,
)

from tiffinlake.functions.geo import is_valid_position
from tiffinlake.functions.keys import hash_key, format_key_timestamp
from tiffinlake.functions.measures import null_to_zero, safe_divide
from tiffinlake.functions.text import (
    with_pushdown_barrier,
    parse_decimal,
    parse_timestamp,
)
from tiffinlake.functions.time import hour_start, time_bucket_start
from tiffinlake.sources.schemas import ARRIVAL_ORDER_COLUMNS, LINEAGE_COLUMNS

COORDINATE_TYPE = "decimal(18,15)"
BATTERY_TYPE = "decimal(7,4)"

# Coordinates are rounded to this many decimal places (about one meter) for deduplication.
DEDUP_DECIMAL_PLACES = 5

# The timestamp comes first because Spark sorts fastest when the leading key has high cardinality.
PING_DEDUP_KEY = ("ping_ts", "driver_id", "latitude_rounded", "longitude_rounded")

# Target rows per hash bucket (`lane`) within a day. Each bucket is sorted by one task and written as one file.
LANE_ROWS = 250_000

# Approximate number of pings a task can sort in memory. Much larger partitions spill entirely to disk.
TASK_ROWS = 1_000_000

_BUCKETED_DEDUP_KEY = (
    "event_date",
    "lane",
    "driver_id",
    "ping_ts",
    "latitude_rounded",
    "longitude_rounded",
)

_READING_COLUMNS = ("latitude", "longitude", "battery_level")
CLEAN_COLUMNS = (
    "driver_id",
    "ping_ts",
    *_READING_COLUMNS,
    "event_date",
    *LINEAGE_COLUMNS,
)


def parse_readings() -> dict[str, Column]:
    """Return expressions that parse a raw ping's coordinates and battery level as decimals, keyed by column name."""
    return {
        "latitude": parse_decimal(col("latitude"), COORDINATE_TYPE),
        "longitude": parse_decimal(col("longitude"), COORDINATE_TYPE),
        "battery_level": parse_decimal(col("battery_level"), BATTERY_TYPE),
    }


def parse_ping_timestamps(raw_pings: DataFrame) -> DataFrame:
    """Like `parse_pings`, but leave the readings as strings, for steps that only need them for a few rows."""
    parsed = raw_pings.withColumn(
        "ping_ts", with_pushdown_barrier(parse_timestamp(col("ping_ts")))
    )
    return parsed.withColumn("event_date", to_date("ping_ts")).select(*CLEAN_COLUMNS)


def parse_pings(raw_pings: DataFrame) -> DataFrame:
    """Parse raw pings into typed columns. Supports both batch and streaming DataFrames.

    `event_date` is derived from event time, so late-arriving pings are assigned to the correct date.
    """
    return parse_ping_timestamps(raw_pings).withColumns(parse_readings())


def clean_pings(raw_pings: DataFrame) -> DataFrame:
    """Apply `parse_pings` and drop rows without a valid timestamp. No other rows are dropped."""
    return parse_pings(raw_pings).filter(col("ping_ts").isNotNull())


def with_dedup_key(clean: DataFrame, places: int = DEDUP_DECIMAL_PLACES) -> DataFrame:
    """Add the rounded coordinate columns used in `PING_DEDUP_KEY`."""
    return clean.withColumns(
        {f"{axis}_rounded": F.round(axis, places) for axis in ("latitude", "longitude")}
    )


def ping_id() -> Column:
    """Return a ping's surrogate key, a hash of its deduplication key columns."""
    return hash_key(
        "driver_id",
        format_key_timestamp("ping_ts"),
        "latitude_rounded",
        "longitude_rounded",
    )


def repartition_by_time_slice(rows: DataFrame, length: timedelta) -> DataFrame:
    """Repartition by `ping_ts` time slice and driver. Spark skips the shuffle if the partitioning already matches."""
    return rows.repartition(time_bucket_start("ping_ts", length), "driver_id")


def _load(clean: DataFrame) -> DataFrame:
    """Return one row of stats: total `rows`, buckets for the largest day (`lanes`) and hot key hashes (`crowded`)."""
    driver_day_counts = clean.groupBy("event_date", "driver_id").count()
    hot_keys = collect_list(when(col("count") > LANE_ROWS, xxhash64("driver_id")))
    daily_stats = driver_day_counts.groupBy("event_date").agg(
        F.sum("count").alias("rows"), hot_keys.alias("crowded")
    )
    return daily_stats.select(
        null_to_zero(F.sum("rows")).alias("rows"),
        coalesce(ceil(F.max(daily_stats.rows) / LANE_ROWS), lit(1)).alias("lanes"),
        array_distinct(flatten(collect_list("crowded"))).alias("crowded"),
    )


def _with_buckets(
    clean: DataFrame, skew_handler: Callable[[DataFrame], DataFrame], hot_keys: Column
) -> DataFrame:
    """Assign each ping a bucket (`lane`) within its `event_date`, colocating each driver's pings for the day.

    Consecutive pings from a device differ by only a few bytes, so they compress much better colocated than
    distributed by deduplication key. This layout also suits a date-partitioned table, avoiding a shuffle on write.

    A driver with more than `LANE_ROWS` pings in one day is a hot key, so there is at most one per `LANE_ROWS` rows.
    Its rows go through `skew_handler`, which must assign a `lane` that distributes them even if most are duplicates.
    """
    driver_hash = xxhash64("driver_id")
    is_hot_key = array_contains(hot_keys, driver_hash)
    non_skewed_pings = clean.filter(~is_hot_key).withColumn("lane", driver_hash)
    return non_skewed_pings.unionByName(
        skew_handler(clean.filter(is_hot_key)), allowMissingColumns=True
    )


def _repartition_by_bucket(
    clean: DataFrame, skew_handler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the pings and repartition by date and bucket, adding partitions if the session default would spill."""
    [stats] = _load(clean).collect()
    bucketed = _with_buckets(
        clean, skew_handler, lit(stats.crowded).cast("array<bigint>")
    )
    bucketed = bucketed.withColumn("lane", pmod("lane", lit(stats.lanes)))
    num_partitions = stats.rows // TASK_ROWS
    if num_partitions > int(
        clean.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return bucketed.repartition(num_partitions, "event_date", "lane")
    return bucketed.repartition("event_date", "lane")


def _is_first_ingested(*partition_by: Column | str) -> Column:
    return (
        row_number().over(
            Window.partitionBy(*partition_by).orderBy(*ARRIVAL_ORDER_COLUMNS)
        )
        == 1
    )


def deduplicate_pings(
    clean: DataFrame,
    places: int = DEDUP_DECIMAL_PLACES,
    *,
    slices: timedelta | None = None,
) -> DataFrame:
    """Build the ping fact: the first ingested row per ping, with unrounded coordinates, partitioned by date and bucket.

    With `slices`, the result is instead partitioned by `repartition_by_time_slice` with that slice length. Downstream
    track operators that use the same slices can then reuse the partitioning and shuffle only their own rows.

    For hot keys, Spark applies a top-1 filter both before and after an earlier shuffle, so duplicates are dropped
    map-side regardless of how many there are.
    """

    def deduplicate_hot_keys(skewed_pings: DataFrame) -> DataFrame:
        ranked = with_dedup_key(skewed_pings, places).withColumn(
            "is_original", _is_first_ingested(*PING_DEDUP_KEY)
        )
        return ranked.filter("is_original").select(
            *CLEAN_COLUMNS, xxhash64(*PING_DEDUP_KEY).alias("lane")
        )

    clean = clean.select(*CLEAN_COLUMNS)
    if slices is None:
        partitioned = _repartition_by_bucket(clean, deduplicate_hot_keys)
        dedup_key = _BUCKETED_DEDUP_KEY
    else:
        partitioned = repartition_by_time_slice(
            _with_buckets(
                clean, deduplicate_hot_keys, _load(clean).select("crowded").scalar()
            ),
            slices,
        )
        dedup_key = (*PING_DEDUP_KEY, time_bucket_start("ping_ts", slices))
    return (
        with_dedup_key(partitioned, places)
        .withColumn("is_original", _is_first_ingested(*dedup_key))
        .filter("is_original")
        .select(ping_id().alias("ping_id"), *CLEAN_COLUMNS)
    )


def get_distinct_ping_keys(clean: DataFrame) -> DataFrame:
    """Return the distinct deduplication keys. Cheaper than `deduplicate_pings` when ingestion order is irrelevant."""
    return with_dedup_key(clean).select(*PING_DEDUP_KEY).distinct()


def to_unique_ping_rows(ping_keys: DataFrame) -> DataFrame:
    """Convert deduplication keys to rows of the live unique pings table: add date and `ping_id`, rebalance by date.

    `ping_id` is larger than the other columns combined and does not compress, so it is computed after the shuffle.
    """
    rebalanced = ping_keys.withColumn("event_date", to_date("ping_ts")).hint(
        "rebalance", "event_date"
    )
    key_columns = ["event_date", ping_id().alias("ping_id")]
    return rebalanced.select(
        "driver_id", "ping_ts", "latitude_rounded", "longitude_rounded", *key_columns
    )


def flag_duplicates(clean: DataFrame, places: int = DEDUP_DECIMAL_PLACES) -> DataFrame:
    """Add `is_duplicate_flag` to every clean row. The flag is false for exactly one row per ping.

    Hot keys are ranked in two stages so that no task sorts all duplicates of a ping: first within chunks of about
    16,000 consecutive input rows, and then across only the top-ranked rows of those chunks.
    """
    duplicate_chunk_id = col("beaten_in")

    def flag_within_chunks(skewed_pings: DataFrame) -> DataFrame:
        return (
            with_dedup_key(skewed_pings, places)
            .withColumn("share", shiftright(monotonically_increasing_id(), 14))
            .withColumn(
                "beaten_in",
                when(~_is_first_ingested(*PING_DEDUP_KEY, "share"), col("share")),
            )
            .select(
                *CLEAN_COLUMNS,
                duplicate_chunk_id,
                xxhash64(*PING_DEDUP_KEY, duplicate_chunk_id).alias("lane"),
            )
        )

    is_original = duplicate_chunk_id.isNull() & _is_first_ingested(
        *_BUCKETED_DEDUP_KEY, duplicate_chunk_id
    )
    partitioned = with_dedup_key(
        _repartition_by_bucket(clean.select(*CLEAN_COLUMNS), flag_within_chunks), places
    )
    return partitioned.select(*CLEAN_COLUMNS, (~is_original).alias("is_duplicate_flag"))


def count_retries(clean: DataFrame, places: int = DEDUP_DECIMAL_PLACES) -> DataFrame:
    """Count received rows, unique pings, duplicates and the maximum copies of any one ping, per driver and day.

    Input from `flag_duplicates`, which must use the same `places`, is not flagged again: only its retries are grouped
    by deduplication key. Groups with a single retry are filtered out early, since the daily total accounts for them.
    """
    flagged = (
        clean
        if "is_duplicate_flag" in clean.columns
        else flag_duplicates(clean, places)
    )
    is_retry = col("is_duplicate_flag")
    is_daily_total = col("retried").isNull()
    # Every row counts toward the daily total (null key); retries also count toward their deduplication key.
    grouping_keys = when(is_retry, array(lit(None), struct(*PING_DEDUP_KEY))).otherwise(
        array(lit(None))
    )
    counts = (
        with_dedup_key(flagged, places)
        .select(
            "driver_id",
            to_date("ping_ts").alias("event_date"),
            is_retry,
            explode(grouping_keys).alias("retried"),
        )
        .groupBy("driver_id", "event_date", "retried")
        .agg(
            count_if(~is_retry).alias("originals"), count_if(is_retry).alias("retries")
        )
    )
    unique_count = F.sum("originals")
    retry_count = F.sum(when(is_daily_total, col("retries")))
    max_retries = coalesce(
        F.max(when(~is_daily_total, col("retries"))), least(retry_count, lit(1))
    )
    return (
        counts.filter(is_daily_total | (col("retries") > 1))
        .groupBy("driver_id", "event_date")
        .agg(
            (unique_count + retry_count).alias("received_rows"),
            unique_count.alias("unique_pings"),
            retry_count.alias("duplicate_rows"),
            (max_retries + 1).alias("max_copies"),
        )
    )


def located_pings(pings: DataFrame) -> DataFrame:
    """Filter to pings with a non-null `driver_id` and valid coordinates."""
    return pings.filter(
        col("driver_id").isNotNull()
        & is_valid_position(col("latitude"), col("longitude"))
    )


def compute_hourly_availability(pings: DataFrame) -> DataFrame:
    """Aggregate ping activity per driver and hour. Hours without pings are omitted."""
    return pings.groupBy(hour_start("ping_ts").alias("hour_ts"), "driver_id").agg(
        count("*").alias("ping_count"),
        F.min("ping_ts").alias("first_ping_ts"),
        F.max("ping_ts").alias("last_ping_ts"),
        lit(True).alias("is_active_in_hour"),
    )


def merge_availability(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two `compute_hourly_availability` results computed from disjoint sets of pings."""
    combined = left.unionByName(right)
    return combined.groupBy("hour_ts", "driver_id").agg(
        F.sum("ping_count").alias("ping_count"),
        F.min("first_ping_ts").alias("first_ping_ts"),
        F.max("last_ping_ts").alias("last_ping_ts"),
        bool_or("is_active_in_hour").alias("is_active_in_hour"),
    )


def count_late_arrivals(
    pings: DataFrame, by: Sequence[Column | str] = ("event_date",)
) -> DataFrame:
    """Count pings first ingested after their event date, and report the maximum delay in days."""
    days_late = datediff(to_date("ingested_at"), "event_date")
    late_count = count_if(days_late > 0)
    return pings.groupBy(*by).agg(
        count("*").alias("total_pings"),
        late_count.alias("late_pings"),
        safe_divide(late_count, count("*")).alias("late_share"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
    )


def active_days(clean: DataFrame) -> DataFrame:
    """Return the distinct (`driver_id`, `event_date`) pairs, excluding null drivers."""
    return (
        clean.filter(col("driver_id").isNotNull())
        .select("driver_id", "event_date")
        .distinct()
    )


def estimate_rolling_active_drivers(
    clean: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active drivers over each trailing window, as `drivers_<days>d`, for every date with pings.

    Each day is aggregated into one HyperLogLog sketch (under 1% standard error), and only the sketches are merged.
    """
    daily_sketches = (
        active_days(clean)
        .groupBy("event_date")
        .agg(hll_sketch_agg("driver_id", 14).alias("sketch"))
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        ).alias(f"drivers_{days}d")
        for days in window_days
    ]
    return (
        exploded.groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(*estimates, (F.min("age") == 0).alias("has_pings"))
        .filter("has_pings")
        .drop("has_pings")
    )
