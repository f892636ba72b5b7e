"""Order fulfillment durations by stage, and the operations reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    rint,
    struct,
    when,
)

from tiffinlake.functions.measures import sum_money, safe_divide
from tiffinlake.functions.time import MINUTE, elapsed, to_microseconds, month_start
from tiffinlake.operators.events import (
    CORE_MILESTONES,
    get_first_status_times,
    time_column,
)
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.orders import LATE_THRESHOLD_MINUTES, ORDER_ID_COLUMNS
from tiffinlake.operators.vendors import get_current_vendors

_STAGE_STATUSES = ("COOKING", "ARRIVED_AT_VENDOR", "READY", "PICKED_UP", "CANCELLED")

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def _with_event_times(
    orders: DataFrame, events: DataFrame | None, statuses: Sequence[str]
) -> DataFrame:
    if events is None:
        return orders.withColumns(
            {time_column(status): lit(None).cast("timestamp") for status in statuses}
        )
    return orders.join(get_first_status_times(events, statuses), "order_id", "left")


def _with_milestones(orders_with_times: DataFrame) -> DataFrame:
    """Fall back to the order's own timestamp where the log has no placement, delivery or cancellation event."""
    fallbacks = {
        time_column(status): order_col for status, order_col in CORE_MILESTONES.items()
    }
    return orders_with_times.withColumns(
        {name: coalesce(name, order_col) for name, order_col in fallbacks.items()}
    )


def _stage_measures() -> dict[str, Column]:
    wait_until_ready = elapsed("arrived_at_vendor_ts", "ready_ts", MINUTE)
    return {
        "kitchen_time_minutes": elapsed("cooking_ts", "ready_ts", MINUTE),
        "driver_wait_time_minutes": elapsed(
            "arrived_at_vendor_ts", "picked_up_ts", MINUTE
        ),
        "wait_until_ready_minutes": when(wait_until_ready < 0, 0.0).otherwise(
            wait_until_ready
        ),
        "cancelled_after_food_prepared": coalesce(
            col("ready_ts") < col("cancelled_ts"), lit(False)
        ),
    }


def with_stage_times(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Add kitchen time, driver wait until pickup and until the food is ready, and a cancelled-after-prep flag."""
    measures = [measure.alias(name) for name, measure in _stage_measures().items()]
    return _with_event_times(orders, events, _STAGE_STATUSES).select(
        *orders.columns, *measures
    )


def with_delivery_cycle(
    orders: DataFrame, late_minutes: float = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Add the minutes from `placed_ts` to `delivered_ts` and a late flag. Both are null if either timestamp is null."""
    cycle_minutes = elapsed("placed_ts", "delivered_ts", MINUTE)
    return orders.withColumns(
        {
            "delivery_cycle_minutes": cycle_minutes,
            "is_late_delivery_45m": cycle_minutes > late_minutes,
        }
    )


def build_fulfillment_mart(
    orders: DataFrame,
    events: DataFrame | None,
    vendors: DataFrame,
    late_minutes: float = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Build one row per order with its timing metrics and its vendor's current neighborhood and cuisine.

    Logged timestamps take precedence over the order's own columns. If `events` is None, only those columns
    are used and the stage times are null.
    """
    orders_with_times = _with_event_times(
        orders, events, ["PLACED", "DELIVERED", *_STAGE_STATUSES]
    ).withColumns(_stage_measures())
    vendor_attributes = get_current_vendors(
        vendors, "neighborhood_canonical", "cuisine_type"
    )
    enriched_orders = join_lookup(
        _with_milestones(orders_with_times), vendor_attributes, ["vendor_id"]
    )

    cycle_minutes = col("delivery_cycle_minutes")
    bucket = (
        when(cycle_minutes <= 30, "0-30")
        .when(cycle_minutes <= 45, "31-45")
        .when(cycle_minutes <= 60, "46-60")
        .when(cycle_minutes > 60, "60+")
        .otherwise("UNKNOWN")
    )
    return with_delivery_cycle(enriched_orders, late_minutes).select(
        *ORDER_ID_COLUMNS,
        "neighborhood_canonical",
        "cuisine_type",
        *map(time_column, CORE_MILESTONES),
        cycle_minutes,
        "is_late_delivery_45m",
        bucket.alias("delivery_time_bucket"),
        elapsed("placed_ts", "cancelled_ts", MINUTE).alias("cancel_after_minutes"),
        "kitchen_time_minutes",
        "driver_wait_time_minutes",
        "cancelled_after_food_prepared",
    )


def compute_late_rates(
    fulfillment: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the late delivery rate and the mean delivery time."""
    delivered_count = count("is_late_delivery_45m")
    late_count = count_if("is_late_delivery_45m")
    return fulfillment.groupBy(*by).agg(
        count("*").alias("total_orders"),
        delivered_count.alias("delivered_orders"),
        late_count.alias("late_orders"),
        safe_divide(late_count, delivered_count).alias("late_rate"),
        avg("delivery_cycle_minutes").alias("avg_delivery_cycle_minutes"),
    )


def compute_eta_accuracy(
    orders: DataFrame, events: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute how often and by how much deliveries exceed the promised ETA. `by` may reference `placed_ts`."""
    orders_with_times = with_delivery_cycle(
        _with_milestones(_with_event_times(orders, events, list(CORE_MILESTONES)))
    )
    error_minutes = col("delivery_cycle_minutes") - col("promised_eta_minutes")
    miss_minutes = when(error_minutes > 0, error_minutes)
    return orders_with_times.groupBy(*by).agg(
        count("*").alias("total_orders"),
        count("delivery_cycle_minutes").alias("delivered_orders"),
        count(error_minutes).alias("measured_orders"),
        count(miss_minutes).alias("missed_orders"),
        safe_divide(count(miss_minutes), count(error_minutes)).alias("miss_rate"),
        avg(error_minutes).alias("avg_error_minutes"),
        avg(miss_minutes).alias("avg_miss_minutes"),
        F.max(miss_minutes).alias("max_miss_minutes"),
    )


def compute_lateness_by_stage(
    orders: DataFrame,
    events: DataFrame,
    by: Sequence[Column | str] = (),
    late_minutes: float = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Compute how much longer each stage takes on average for late deliveries than for on-time ones.

    Only orders whose logged stages are all present and in order are included. `main_cause` is the stage
    with the largest excess, and is null unless a group has both late and on-time deliveries.
    """
    orders_with_times = orders.join(
        get_first_status_times(
            events, ["PLACED", "ACCEPTED", "PICKED_UP", "DELIVERED"]
        ),
        "order_id",
    )
    stage_durations = {
        "dispatch": elapsed("placed_ts", "accepted_ts", MINUTE),
        "pickup": elapsed("accepted_ts", "picked_up_ts", MINUTE),
        "travel": elapsed("picked_up_ts", "delivered_ts", MINUTE),
    }
    for minutes in stage_durations.values():
        orders_with_times = orders_with_times.filter(minutes >= 0)

    is_late = col("is_late_delivery_45m")
    excess_by_stage = {
        stage: avg(when(is_late, duration)) - avg(when(~is_late, duration))
        for stage, duration in stage_durations.items()
    }
    main_cause = coalesce(
        *(
            when(excess == greatest(*excess_by_stage.values()), stage)
            for stage, excess in excess_by_stage.items()
        )
    )
    return (
        with_delivery_cycle(orders_with_times, late_minutes)
        .groupBy(*by)
        .agg(
            count("*").alias("measured_orders"),
            count_if(is_late).alias("late_orders"),
            *(
                excess.alias(f"excess_{stage}_minutes")
                for stage, excess in excess_by_stage.items()
            ),
            main_cause.alias("main_cause"),
        )
    )


def compute_cycle_percentiles(
    fulfillment: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate delivery time percentiles per neighborhood and month, using bounded-size sketches."""
    cycle_minutes = col("delivery_cycle_minutes")
    percentile_values = percentile_approx(
        cycle_minutes,
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        fulfillment.filter(cycle_minutes.isNotNull())
        .groupBy(
            "neighborhood_canonical", month_start("placed_ts").alias("month_start")
        )
        .agg(
            count("*").alias("delivered_orders"),
            *(
                percentile_values[index].alias(f"p{percentile}_minutes")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def compute_stage_metrics(
    stage_times: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute mean kitchen time, mean driver wait for the food, and the share of all orders cancelled after prep."""
    cancelled_after_prep_count = count_if("cancelled_after_food_prepared")
    return stage_times.groupBy(*by).agg(
        count("*").alias("total_orders"),
        avg("kitchen_time_minutes").alias("avg_kitchen_minutes"),
        avg("wait_until_ready_minutes").alias("avg_driver_wait_minutes"),
        cancelled_after_prep_count.alias("cancelled_after_prep"),
        safe_divide(cancelled_after_prep_count, count("*")).alias(
            "cancel_after_prep_rate"
        ),
    )


def compute_food_waste(
    stage_times: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the count, rate and total value of orders cancelled after the food was ready."""
    is_wasted = col("cancelled_after_food_prepared")
    return stage_times.groupBy(*by).agg(
        count("*").alias("total_orders"),
        count_if(is_wasted).alias("wasted_orders"),
        safe_divide(count_if(is_wasted), count("*")).alias("cancel_after_prep_rate"),
        sum_money("order_value_app", where=is_wasted).alias("wasted_order_value"),
    )


def rank_vendors_by_wait(
    stage_times: DataFrame, vendors: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` vendors with the longest mean driver wait for the food, breaking ties by lowest vendor ID."""
    wait_minutes = col("wait_until_ready_minutes")
    # Whole microseconds sum exactly, avoiding floating-point error, so equal means tie regardless of row order.
    wait_micros = (
        rint(wait_minutes * to_microseconds(MINUTE))
        .cast("bigint")
        .cast("decimal(20,0)")
    )
    top_vendors = (
        stage_times.filter(col("vendor_id").isNotNull() & wait_minutes.isNotNull())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("measured_orders"),
            (avg(wait_micros).cast("double") / to_microseconds(MINUTE)).alias(
                "avg_wait_minutes"
            ),
        )
        .select(
            struct((-col("avg_wait_minutes")).alias("longest_first"), "*").alias(
                "entry"
            )
        )
        .orderBy("entry")
        .limit(top)
    )
    ranked_vendors = top_vendors.agg(
        array_sort(collect_list("entry")).alias("entries")
    ).select(posexplode("entries"))
    return (
        ranked_vendors.select((col("pos") + 1).alias("wait_rank"), "col.*")
        .join(get_current_vendors(vendors, "vendor_name"), "vendor_id", "left")
        .select(
            "wait_rank",
            "vendor_id",
            "vendor_name",
            "measured_orders",
            "avg_wait_minutes",
        )
    )
