"""Date and time-of-day dimensions, and the foreign keys that link fact tables to them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    get,
    hour,
    lit,
    minute,
    month,
    quarter,
    second,
    sequence,
    timestamp_seconds,
    to_date,
    weekday,
    weekofyear,
    year,
)

from tiffinlake.functions.time import date_key, time_key

SECONDS_PER_DAY = 86_400

# The four six-hour parts of a day, starting at midnight.
DAY_PARTS = ["NIGHT", "MORNING", "AFTERNOON", "EVENING"]

# Maps each fact table to its source timestamp or date column and the prefix of its calendar keys.
CALENDAR_KEY_SPECS = {
    "order_events_audit": ("status_ts", "status"),
    "driver_assignment_facts": ("assigned_ts", "assigned"),
    "gps_dedup": ("ping_ts", "ping"),
    "settlement_facts": ("settlement_date", "settlement"),
}


def build_date_dimension(facts: DataFrame, timestamp_col: str) -> DataFrame:
    """Build one row per date in the range of `timestamp_col`, with ISO weekday and week number."""
    date_range = facts.agg(
        sequence(to_date(F.min(timestamp_col)), to_date(F.max(timestamp_col))).alias(
            "dates"
        )
    )
    calendar_date = col("calendar_date")
    day_of_week = weekday(calendar_date) + 1
    return date_range.select(explode("dates").alias("calendar_date")).select(
        date_key(calendar_date).alias("date_id"),
        calendar_date,
        day_of_week.alias("day_of_week"),
        weekofyear(calendar_date).alias("week"),
        month(calendar_date).alias("month"),
        quarter(calendar_date).alias("quarter"),
        year(calendar_date).alias("year"),
        (day_of_week >= 6).alias("is_weekend"),
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension, with one row per second of the day."""
    timestamp = timestamp_seconds("id")
    return spark.range(SECONDS_PER_DAY, numPartitions=1).select(
        time_key(timestamp).alias("time_id"),
        hour(timestamp).alias("hour"),
        minute(timestamp).alias("minute"),
        second(timestamp).alias("second"),
        get(lit(DAY_PARTS), floor(hour(timestamp) / 6).cast("int")).alias(
            "part_of_day"
        ),
    )


def with_calendar_keys(facts: DataFrame, timestamp_col: str, prefix: str) -> DataFrame:
    """Add `<prefix>_date_id` and `<prefix>_time_id` from `timestamp_col`. A date column yields only the date key."""
    keyed_facts = facts.withColumn(f"{prefix}_date_id", date_key(timestamp_col))
    return (
        keyed_facts
        if dict(facts.dtypes)[timestamp_col] == "date"
        else keyed_facts.withColumn(f"{prefix}_time_id", time_key(timestamp_col))
    )


def add_fact_calendar_keys(fact_name: str, facts: DataFrame) -> DataFrame:
    """Add calendar keys to a fact table listed in `CALENDAR_KEY_SPECS`, preserving all rows and columns."""
    return with_calendar_keys(facts, *CALENDAR_KEY_SPECS[fact_name])


def compute_calendar_coverage(
    keyed_facts: Mapping[str, DataFrame], date_dim: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Count each fact table's rows per date and part of day, and flag whether the date exists in `date_dim`."""

    def select_calendar_keys(fact_name: str) -> DataFrame:
        prefix = CALENDAR_KEY_SPECS[fact_name][1]
        available_keys = [
            key
            for key in ("date_id", "time_id")
            if f"{prefix}_{key}" in keyed_facts[fact_name].columns
        ]
        key_columns = [col(f"{prefix}_{key}").alias(key) for key in available_keys]
        return keyed_facts[fact_name].select(
            lit(fact_name).alias("fact_name"), *key_columns
        )

    all_keys = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(select_calendar_keys, keyed_facts),
    )
    enriched_keys = with_time_of_day(
        all_keys.withColumnRenamed("time_id", "time_key"), time_dim, "time_key"
    )
    counts = enriched_keys.groupBy("fact_name", "date_id", "part_of_day").agg(
        count("*").alias("fact_rows"),
        F.min("time_key").alias("first_time_id"),
        F.max("time_key").alias("last_time_id"),
    )
    in_calendar = col("calendar_date").isNotNull().alias("in_calendar")
    return counts.join(date_dim, "date_id", "left").select(*counts.columns, in_calendar)


def with_time_of_day(
    facts: DataFrame, time_dim: DataFrame, time_id_col: str
) -> DataFrame:
    """Add the columns of the time dimension, which is broadcast because it always has 86,400 rows."""
    return facts.join(
        broadcast(time_dim), col(time_id_col) == col("time_id"), "left"
    ).drop("time_id")
