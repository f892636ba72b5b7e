"""Ghosting detection: find orders where the driver accepts and then does not move."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from tiffinlake.functions.geo import distance_meters
from tiffinlake.functions.measures import null_to_zero, safe_divide
from tiffinlake.functions.time import week_start
from tiffinlake.operators.events import get_first_status_times
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.tracks import with_window_endpoints

GHOSTING_COLUMNS = (
    "order_id",
    "driver_id",
    "accepted_ts",
    "ping_count",
    "first_ping_ts",
    "last_ping_ts",
    "movement_meters",
    "ghosting_status",
    "is_ghosting_candidate",
)


@dataclass(frozen=True)
class GhostingRule:
    """A driver must move more than `meters` within `window` of accepting. Smaller movements count as GPS noise."""

    window: timedelta = timedelta(minutes=10)
    meters: float = 50


DEFAULT_GHOSTING_RULE = GhostingRule()


def accepted_orders(
    orders: DataFrame, events: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return orders that have a driver and an ACCEPTED event, with the earliest such event's time as `accepted_ts`."""
    assigned_orders = orders.filter(col("driver_id").isNotNull()).select(
        "order_id", "driver_id", *extra_columns
    )
    return assigned_orders.join(
        get_first_status_times(events, ["ACCEPTED"]), "order_id"
    )


def _classify_movement(
    accepted: DataFrame, pings: DataFrame, rule: GhostingRule
) -> DataFrame:
    ping_count = col("ping_count")
    first_point = col("first_point")
    last_point = col("last_point")
    status = (
        when(ping_count == 0, "NO_GPS_AFTER_ACCEPTED")
        .when(ping_count == 1, "ONLY_ONE_GPS_PING")
        .when(col("movement_meters") <= rule.meters, f"LOW_MOVEMENT_<={rule.meters:g}M")
        .otherwise("MOVED")
    )
    with_movement = with_window_endpoints(
        accepted, pings, "accepted_ts", rule.window
    ).withColumns(
        {
            "first_ping_ts": first_point.ping_ts,
            "last_ping_ts": last_point.ping_ts,
            "movement_meters": when(
                ping_count > 1, distance_meters(first_point, last_point)
            ).otherwise(0.0),
        }
    )
    return with_movement.withColumns(
        {"ghosting_status": status, "is_ghosting_candidate": status != "MOVED"}
    )


def detect_ghosting(
    accepted: DataFrame, pings: DataFrame, rule: GhostingRule = DEFAULT_GHOSTING_RULE
) -> DataFrame:
    """Classify each accepted order using its driver's pings in the window after acceptance.

    Movement is the distance from the first ping to the last, so a round trip counts as no movement.
    If either of those two pings has a null coordinate, the order is classified as MOVED.
    """
    return _classify_movement(
        accepted.select("order_id", "driver_id", "accepted_ts"), pings, rule
    ).select(*GHOSTING_COLUMNS)


def with_unaccepted_orders(ghosting: DataFrame, orders: DataFrame) -> DataFrame:
    """Add orders that have a driver but cannot be classified because no ACCEPTED event was logged."""
    assigned_orders = orders.filter(col("driver_id").isNotNull()).select(
        "order_id", "driver_id"
    )
    defaults = {"ping_count": 0, "ghosting_status": "NO_ACCEPTED_EVENT"}
    movement = when(col("accepted_ts").isNotNull(), col("movement_meters")).otherwise(
        0.0
    )
    joined = assigned_orders.join(ghosting.drop("driver_id"), "order_id", "left")
    return joined.fillna(defaults).withColumn("movement_meters", movement)


def assess_pickup_approach(
    accepted: DataFrame,
    pings: DataFrame,
    pickups: DataFrame,
    rule: GhostingRule = DEFAULT_GHOSTING_RULE,
) -> DataFrame:
    """Extend ghosting detection to also flag drivers who move but end up no closer to the vendor's `pickup`."""
    with_distances = join_lookup(
        _classify_movement(accepted, pings, rule), pickups, ["vendor_id"]
    ).withColumns(
        {
            "start_distance_meters": distance_meters(col("first_point"), col("pickup")),
            "end_distance_meters": distance_meters(col("last_point"), col("pickup")),
        }
    )
    moved_closer = when(
        col("ping_count") > 1, col("end_distance_meters") < col("start_distance_meters")
    )
    return with_distances.select(
        "order_id",
        "driver_id",
        "vendor_id",
        "ghosting_status",
        "start_distance_meters",
        "end_distance_meters",
        moved_closer.alias("moved_toward_pickup"),
        (col("is_ghosting_candidate") | moved_closer.eqNullSafe(False)).alias(
            "is_ghosting_refined"
        ),
    )


def build_weekly_roster(drivers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per driver and week, from onboarding through `as_of`."""
    weeks = sequence(week_start("onboarding_date"), lit(as_of), lit(timedelta(weeks=1)))
    onboarded = drivers.filter(col("onboarding_date") <= lit(as_of))
    return onboarded.select("driver_id", explode(weeks).alias("week_start_date"))


def build_weekly_scorecard(
    availability: DataFrame,
    ghosting: DataFrame,
    roster: DataFrame | None = None,
    *,
    min_hours: int = 10,
    min_orders: int = 5,
    high_rate: float = 0.2,
) -> DataFrame:
    """Aggregate active hours and ghosting metrics per driver and week.

    A week can be HIGH_GHOSTING only if it meets `min_hours` and `min_orders`, since rates from small samples are
    unreliable. Weeks with no activity are included, as INACTIVE, only if they appear in the driver-week `roster`.
    """

    def select_weekly_counts(
        df: DataFrame, timestamp_col: str, **counts: Column
    ) -> DataFrame:
        count_exprs = [
            count.cast("bigint").alias(name) for name, count in counts.items()
        ]
        return df.select(
            "driver_id",
            week_start(timestamp_col).alias("week_start_date"),
            *count_exprs,
        )

    hours = select_weekly_counts(
        availability,
        "hour_ts",
        active_hours=col("is_active_in_hour"),
        total_pings=col("ping_count"),
    )
    orders = select_weekly_counts(
        ghosting.filter(col("accepted_ts").isNotNull()),
        "accepted_ts",
        orders_with_accepted_event=lit(1),
        ghosted_orders=col("is_ghosting_candidate"),
    )
    activity = hours.unionByName(orders, allowMissingColumns=True)
    if roster is not None:
        activity = activity.unionByName(roster, allowMissingColumns=True)
    count_columns = (
        "active_hours",
        "total_pings",
        "orders_with_accepted_event",
        "ghosted_orders",
    )
    weekly_totals = activity.groupBy("driver_id", "week_start_date").agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in count_columns)
    )

    active_hours = col("active_hours")
    accepted_count = col("orders_with_accepted_event")
    ghosting_rate = safe_divide("ghosted_orders", accepted_count)
    status = (
        when(active_hours + accepted_count == 0, "INACTIVE")
        .when(
            (active_hours >= min_hours)
            & (accepted_count >= min_orders)
            & (ghosting_rate >= high_rate),
            "HIGH_GHOSTING",
        )
        .otherwise("OK")
    )
    return weekly_totals.withColumns(
        {"ghosting_rate": ghosting_rate, "driver_week_status": status}
    )


def find_repeat_ghosting_drivers(scorecard: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Return drivers with at least `min_weeks` HIGH_GHOSTING weeks, along with their totals across all weeks."""
    high_ghosting_week = when(
        col("driver_week_status") == "HIGH_GHOSTING", col("week_start_date")
    )
    return (
        scorecard.groupBy("driver_id")
        .agg(
            F.count(high_ghosting_week).alias("high_ghosting_weeks"),
            F.min(high_ghosting_week).alias("first_high_week"),
            F.max(high_ghosting_week).alias("last_high_week"),
            F.sum("orders_with_accepted_event").alias("accepted_orders"),
            F.sum("ghosted_orders").alias("ghosted_orders"),
        )
        .filter(col("high_ghosting_weeks") >= min_weeks)
        .withColumn("ghosting_rate", safe_divide("ghosted_orders", "accepted_orders"))
    )
