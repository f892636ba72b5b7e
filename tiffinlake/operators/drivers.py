"""Driver metrics derived from GPS pings: distance, routes, online sessions and churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    last,
    least,
    lit,
    to_date,
    when,
)

from tiffinlake.functions.geo import distance_meters, is_valid_position
from tiffinlake.functions.measures import null_to_zero, safe_divide
from tiffinlake.functions.time import (
    HOUR,
    MINUTE,
    elapsed,
    month_start,
    time_bucket_start,
)
from tiffinlake.operators.ordering import with_sequence_metrics
from tiffinlake.operators.pings import active_days, located_pings
from tiffinlake.operators.tracks import (
    TRACK_SLICE_DURATION,
    count_open_windows_at_pings,
    ping_point,
    with_route_metrics,
)

PING_INTERVAL = timedelta(seconds=30)
SESSION_GAP = timedelta(minutes=5)
GPS_ERROR_METERS = 100

FIRST_MONTH_DAYS = 30
# A driver with no pings for this many days is considered churned.
CHURN_IDLE_DAYS = 28


def compute_daily_activity(pings: DataFrame) -> DataFrame:
    """Compute active minutes and distance travelled per driver and day.

    Distance is summed between consecutive valid positions, skipping invalid ones. It is computed within short time
    buckets and then across bucket boundaries, so a shared login's full day of pings is never sorted in one task.
    """
    valid_point = when(
        is_valid_position(col("latitude"), col("longitude")), ping_point()
    )
    bucketed_pings = pings.filter(col("driver_id").isNotNull()).select(
        time_bucket_start("ping_ts", TRACK_SLICE_DURATION).alias("slice"),
        "driver_id",
        "ping_ts",
        "latitude",
        "longitude",
    )
    bucket_window = Window.partitionBy("slice", "driver_id").orderBy("point")
    bucket_totals = (
        bucketed_pings.repartition("slice", "driver_id")
        .withColumn("point", valid_point)
        .withColumn("previous", lag("point").over(bucket_window))
        .groupBy("slice", "driver_id")
        .agg(
            count("*").alias("pings"),
            F.sum(distance_meters(col("previous"), col("point"))).alias("meters"),
            F.min("point").alias("first_point"),
            F.max("point").alias("last_point"),
        )
        .withColumn("event_date", to_date("slice"))
    )
    preceding_window = (
        Window.partitionBy("driver_id", "event_date")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_meters = distance_meters(col("previous"), col("first_point"))
    return (
        bucket_totals.withColumn(
            "previous", last("last_point", ignorenulls=True).over(preceding_window)
        )
        .groupBy("driver_id", "event_date")
        .agg(
            F.sum("pings").alias("ping_count"),
            (F.sum("pings") * (PING_INTERVAL / MINUTE)).alias("active_minutes"),
            F.sum(null_to_zero("meters") + null_to_zero(boundary_meters)).alias(
                "distance_meters"
            ),
        )
    )


def compute_delivery_routes(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute route metrics for each delivery from pickup to drop-off, inclusive of both timestamps."""
    picked_up_at = col("picked_up_at")
    delivered_at = col("delivered_at")
    trips = orders.filter(
        col("driver_id").isNotNull() & (picked_up_at <= delivered_at)
    ).select("order_id", "driver_id", picked_up_at, delivered_at)
    routes = with_route_metrics(
        trips,
        located_pings(pings),
        picked_up_at,
        delivered_at + lit(timedelta(microseconds=1)),
    )
    return routes.drop("picked_up_at", "delivered_at")


def compute_daily_utilization(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute the share of online time spent on orders per driver and day, counting overlapping orders once.

    A driver is busy from an order's acceptance until it is delivered or cancelled, whichever comes first.
    """
    accepted_at = col("accepted_at")
    ended_at = col("ended_at")
    busy_intervals = orders.select(
        "order_id",
        "driver_id",
        accepted_at,
        least("delivered_at", "cancelled_at").alias("ended_at"),
    )
    busy_ping_count = count_if(col("open_windows") > 0)
    minutes_per_ping = PING_INTERVAL / MINUTE
    return (
        count_open_windows_at_pings(
            busy_intervals.dropna().filter(accepted_at < ended_at),
            pings,
            accepted_at,
            ended_at,
        )
        .groupBy("driver_id", to_date("ping_ts").alias("event_date"))
        .agg(
            (count("*") * minutes_per_ping).alias("active_minutes"),
            (busy_ping_count * minutes_per_ping).alias("busy_minutes"),
            safe_divide(busy_ping_count, count("*")).alias("utilization"),
            F.max("open_windows").alias("most_open_orders"),
        )
    )


def detect_shared_logins(
    pings: DataFrame,
    max_kmh: float = 150,
    min_jumps: int = 20,
    min_jump_share: float = 0.05,
) -> DataFrame:
    """Flag shared logins by counting each driver's GPS jumps: consecutive pings that imply an impossible speed.

    Occasional GPS outliers are normal. Frequent jumps indicate a login used on several devices at once,
    whose distance, hours and ghosting results cannot be attributed to a single driver.
    """
    points = located_pings(pings).select("driver_id", ping_point().alias("point"))
    time_bucket = time_bucket_start("point.ping_ts", TRACK_SLICE_DURATION)
    segments = with_sequence_metrics(
        points, ["driver_id"], "point", slice_by=time_bucket, in_place=True
    )
    current_point = col("point")
    previous_point = col("previous")
    max_plausible_meters = GPS_ERROR_METERS + 1000 * max_kmh * elapsed(
        previous_point.ping_ts, current_point.ping_ts, HOUR
    )
    jump_count = count_if(
        distance_meters(previous_point, current_point) > max_plausible_meters
    )
    return segments.groupBy("driver_id").agg(
        count(previous_point).alias("steps"),
        jump_count.alias("jumps"),
        safe_divide(jump_count, count(previous_point)).alias("jump_share"),
        (
            (jump_count >= min_jumps)
            & (jump_count >= min_jump_share * count(previous_point))
        ).alias("is_shared_login"),
    )


def build_partial_sessions(pings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate pings into partial sessions. A driver's pings in one `gap`-long bucket always share a session."""
    return (
        pings.filter(col("driver_id").isNotNull())
        .groupBy("driver_id", time_bucket_start("ping_ts", gap).alias("slice"))
        .agg(
            F.min("ping_ts").alias("session_start"),
            F.max("ping_ts").alias("session_end"),
            count("*").alias("ping_count"),
        )
        .drop("slice")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each driver's sessions, from `build_partial_sessions` or earlier merges, that are at most `gap` apart.

    The number of partial sessions per driver is bounded by the time range, regardless of ping volume.
    """
    driver_window = Window.partitionBy("driver_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "follows_pause", col("session_start") > max_previous_end + lit(gap)
        )
        .withColumn("session", count_if("follows_pause").over(driver_window))
        .groupBy("driver_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("ping_count").alias("ping_count"),
        )
        .drop("session")
    )


def build_driver_dimension(
    drivers: DataFrame,
    clean_pings: DataFrame,
    as_of: date,
    idle_days: int = CHURN_IDLE_DAYS,
) -> DataFrame:
    """Build the driver dimension. Drivers churn `idle_days` after their last ping, or onboarding if they have none."""
    last_seen = (
        clean_pings.filter(col("event_date") <= lit(as_of))
        .groupBy("driver_id")
        .agg(F.max("event_date").alias("last_active_date"))
    )
    inactivity_cutoff = date_add(
        coalesce("last_active_date", "onboarding_date"), idle_days
    )
    churn_date = when(inactivity_cutoff <= lit(as_of), inactivity_cutoff)
    return drivers.join(last_seen, "driver_id", "left").withColumns(
        {"churn_date": churn_date, "is_active": churn_date.isNull()}
    )


def is_in_first_month(date_col: Column | str) -> Column:
    """Return whether a date or timestamp falls in the first month from the row's `onboarding_date`."""
    return datediff(date_col, "onboarding_date").between(0, FIRST_MONTH_DAYS - 1)


def compute_first_month_outcomes(
    drivers: DataFrame, pings: DataFrame, as_of: date
) -> DataFrame:
    """Return drivers whose observation period has ended by `as_of`, with their first-month activity and churn flag.

    `active_days` and `last_active_day` cover the first month, with onboarding as day 0. `churned` is true
    if the driver sent no pings in the following `CHURN_IDLE_DAYS` days.
    """
    observation_days = FIRST_MONTH_DAYS + CHURN_IDLE_DAYS
    eligible_drivers = drivers.filter(
        col("onboarding_date") <= lit(as_of - timedelta(days=observation_days))
    )
    days_since_onboarding = datediff("event_date", "onboarding_date")
    first_month_day = when(is_in_first_month("event_date"), days_since_onboarding)
    return (
        eligible_drivers.join(active_days(pings), "driver_id", "left")
        .groupBy(*drivers.columns)
        .agg(
            count(first_month_day).alias("active_days"),
            F.max(first_month_day).alias("last_active_day"),
            (
                count_if(
                    days_since_onboarding.between(
                        FIRST_MONTH_DAYS, observation_days - 1
                    )
                )
                == 0
            ).alias("churned"),
        )
    )


def compute_churn_by_cohort(outcomes: DataFrame) -> DataFrame:
    """Compute first-month churn per onboarding month and vehicle type, with mean active days by churn status."""
    is_churned = col("churned")
    active_day_count = col("active_days")
    return outcomes.groupBy(
        month_start("onboarding_date").alias("onboarding_month"), "vehicle_type"
    ).agg(
        count("*").alias("drivers"),
        count_if(is_churned).alias("churned_drivers"),
        safe_divide(count_if(is_churned), count("*")).alias("churn_rate"),
        avg(when(is_churned, active_day_count)).alias("avg_active_days_churned"),
        avg(when(~is_churned, active_day_count)).alias("avg_active_days_retained"),
    )
