"""Driver availability, ghosting, dispatch, distance and churn jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffinlake.operators import dispatch, drivers, ghosting, pings
from tiffinlake.operators.events import combine_events
from tiffinlake.operators.nearest_drivers import nearest_driver_audit
from tiffinlake.operators.tracks import TRACK_SLICE_DURATION
from tiffinlake.operators.visits import detect_pickup_visits
from tiffinlake.plans.star import AS_OF, StarSchema
from tiffinlake.session import checkpoint
from tiffinlake.sources.layout import DRIVER_GHOSTING
from tiffinlake.sources.warehouse import Warehouse


def driver_availability_hourly(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish hourly driver availability, using ping activity as a proxy for being online."""
    return Warehouse(spark, output).publish(
        "driver_availability_hourly", StarSchema(spark, source).availability
    )


def driver_ghosting(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    window_minutes: float = 10,
    meters: float = 50,
) -> DataFrame:
    """Publish each accepted order's ghosting status, based on driver movement within `window_minutes` of acceptance."""
    star = StarSchema(spark, source)
    rule = ghosting.GhostingRule(timedelta(minutes=window_minutes), meters)
    ghosting_results = ghosting.detect_ghosting(star.accepted_orders, star.pings, rule)
    return Warehouse(spark, output).publish(DRIVER_GHOSTING, ghosting_results)


def driver_ghosting_all_assigned(spark: SparkSession, source: str) -> DataFrame:
    """Return the ghosting status of every assigned order, marking those with no logged acceptance as NO_ACCEPTED_EVENT."""
    star = StarSchema(spark, source)
    return ghosting.with_unaccepted_orders(star.ghosting, star.orders)


def pickup_approach(spark: SparkSession, source: str) -> DataFrame:
    """Refine ghosting detection by checking whether the driver ended up closer to the vendor than they started."""
    star = StarSchema(spark, source)
    return ghosting.assess_pickup_approach(
        star.accepted_orders, star.pings, star.pickups
    )


def gps_pickup_visits(
    spark: SparkSession, source: str, *, meters: float = 50
) -> DataFrame:
    """Derive vendor arrival and departure times from GPS pings to supplement and validate the status log."""
    star = StarSchema(spark, source)
    return detect_pickup_visits(
        star.orders,
        combine_events(star.events, star.orders),
        star.pings,
        star.pickups,
        meters,
    )


def _get_availability_and_ghosting(star: StarSchema) -> tuple[DataFrame, DataFrame]:
    """Return both scorecard inputs, from the warehouse if available and otherwise from the raw pings.

    An action that reads both shuffles the pings only once.
    """
    if star.stores("gps_dedup"):
        return star.availability, star.ghosting
    deduplicated_pings = star.tracks(ghosting.DEFAULT_GHOSTING_RULE.window)
    return pings.compute_hourly_availability(
        deduplicated_pings
    ), ghosting.detect_ghosting(star.accepted_orders, deduplicated_pings)


def _materialize_together(
    availability: DataFrame, ghosting_results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize both DataFrames in a single action so that they share one shuffle of the pings."""
    combined = checkpoint(
        availability.unionByName(ghosting_results, allowMissingColumns=True)
    )
    is_availability_row = col("is_active_in_hour")
    return combined.filter(is_availability_row).select(
        *availability.columns
    ), combined.filter(is_availability_row.isNull()).select(*ghosting_results.columns)


def driver_scorecard_weekly(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish hourly availability, ghosting results and the derived weekly scorecard of driver hours and ghosting rates."""
    warehouse = Warehouse(spark, output)
    star = StarSchema(spark, source)
    availability, ghosting_results = _get_availability_and_ghosting(star)
    if not star.stores("gps_dedup"):
        availability, ghosting_results = _materialize_together(
            availability, ghosting_results
        )
    scorecard = ghosting.build_weekly_scorecard(
        warehouse.publish("driver_availability_hourly", availability),
        warehouse.publish(DRIVER_GHOSTING, ghosting_results),
    )
    return warehouse.publish("driver_scorecard_weekly", scorecard)


def driver_roster_weekly(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the weekly scorecard, plus an INACTIVE row for each week in which an onboarded driver had no activity."""
    star = StarSchema(spark, source)
    roster = ghosting.build_weekly_roster(star.feed("app_drivers"), as_of)
    return ghosting.build_weekly_scorecard(
        *_get_availability_and_ghosting(star), roster
    )


def repeat_ghosters(
    spark: SparkSession, source: str, *, min_weeks: int = 2
) -> DataFrame:
    """Find drivers whose scorecard shows high ghosting in at least `min_weeks` weeks."""
    scorecard = ghosting.build_weekly_scorecard(
        *_get_availability_and_ghosting(StarSchema(spark, source))
    )
    return ghosting.find_repeat_ghosting_drivers(scorecard, min_weeks)


def driver_assignment_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the dispatch fact table: each offer with its response and the driver's first move, arrival and drop-off."""
    return Warehouse(spark, output).publish(
        "driver_assignment_facts", StarSchema(spark, source).assignments
    )


def dispatch_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each driver's offer acceptance rate, response time and rate of not moving after acceptance."""
    star = StarSchema(spark, source)
    offers = star.feed("assignment_attempts")
    if not star.stores("driver_assignment_facts"):
        offers = dispatch.with_first_move(
            dispatch.deduplicate_offers(offers), star.pings
        )
    return dispatch.compute_offer_metrics(offers, by=["driver_id"])


def dispatch_nearest_driver_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check, for each offer, whether an available driver was closer to the vendor than the driver who received it."""
    star = StarSchema(spark, source)
    offers = dispatch.number_offers(star.feed("assignment_attempts"))
    return nearest_driver_audit(offers, star.orders, star.pings, star.pickups)


def driver_daily_activity(spark: SparkSession, source: str) -> DataFrame:
    """Compute minutes online and metres travelled per driver and day, unaffected by retries and late-arriving pings."""
    return drivers.compute_daily_activity(StarSchema(spark, source).pings)


def driver_utilization_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of online time spent on orders rather than idle, per driver and day."""
    star = StarSchema(spark, source)
    return drivers.compute_daily_utilization(star.orders, star.pings)


def driver_shared_logins(
    spark: SparkSession, source: str, *, max_kmh: float = 150
) -> DataFrame:
    """Detect logins active in multiple locations at once, whose metrics cannot be attributed to a single driver."""
    return drivers.detect_shared_logins(
        StarSchema(spark, source).tracks(TRACK_SLICE_DURATION), max_kmh
    )


def order_delivery_routes(spark: SparkSession, source: str) -> DataFrame:
    """Compute each delivery's route length, straight-line distance and longest ping gap from pickup to drop-off."""
    star = StarSchema(spark, source)
    return drivers.compute_delivery_routes(
        star.orders, star.tracks(TRACK_SLICE_DURATION)
    )


def active_drivers_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active driver counts for monitoring supply and churn."""
    return pings.estimate_rolling_active_drivers(StarSchema(spark, source).clean_pings)


def driver_dimension(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF,
    idle_days: int = drivers.CHURN_IDLE_DAYS,
) -> DataFrame:
    """Publish the driver dimension. Churn is not reported, so the churn date is derived from the last ping."""
    star = StarSchema(spark, source)
    dimension = drivers.build_driver_dimension(
        star.feed("app_drivers"), star.clean_pings, as_of, idle_days
    )
    return Warehouse(spark, output).publish("driver_dimension", dimension)


def driver_first_month_churn(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of drivers who churn after their first month, by onboarding month and vehicle."""
    star = StarSchema(spark, source)
    return drivers.compute_churn_by_cohort(
        drivers.compute_first_month_outcomes(
            star.feed("app_drivers"), star.clean_pings, as_of
        )
    )
