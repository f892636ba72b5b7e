"""The dispatch fact table: each offer of an order to a driver, and its outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from tiffinlake.functions.keys import hash_key, key_text, format_key_timestamp
from tiffinlake.functions.measures import safe_divide
from tiffinlake.functions.time import HOUR, SECOND, elapsed, time_bucket_start
from tiffinlake.operators.events import get_first_status_times
from tiffinlake.operators.ghosting import DEFAULT_GHOSTING_RULE, GhostingRule
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.ordering import with_sequence_metrics
from tiffinlake.operators.tracks import find_first_moves

_OFFER_TIMESTAMP_COLUMNS = ("assigned_ts", "accepted_ts", "rejected_ts")
_ACCEPTANCE_KEY = ("driver_id", "accepted_ts")


def deduplicate_offers(attempts: DataFrame) -> DataFrame:
    """Return distinct offers, dropping rows with a null `order_id`, `driver_id` or `assigned_ts`."""
    offers = attempts.select("order_id", "driver_id", *_OFFER_TIMESTAMP_COLUMNS)
    return offers.dropna(subset=["order_id", "driver_id", "assigned_ts"]).distinct()


def _find_moves_after_acceptance(
    offers: DataFrame, pings: DataFrame, rule: GhostingRule
) -> DataFrame:
    acceptances = offers.select(*_ACCEPTANCE_KEY).dropna().distinct()
    pings_with_coordinates = pings.dropna(subset=["latitude", "longitude"])
    return find_first_moves(
        acceptances, pings_with_coordinates, "accepted_ts", rule.window, rule.meters
    )


def with_first_move(
    offers: DataFrame, pings: DataFrame, rule: GhostingRule = DEFAULT_GHOSTING_RULE
) -> DataFrame:
    """Add `first_move_ts`, the first time after acceptance that the driver was `rule.meters` from their start point."""
    return join_lookup(
        offers, _find_moves_after_acceptance(offers, pings, rule), _ACCEPTANCE_KEY
    )


def _offer_sort_key() -> Column:
    """Return a key that sorts an order's offers by assignment time, driver and response times, with nulls last."""
    response_fields = [
        field
        for response_col in ("accepted_ts", "rejected_ts")
        for field in (
            col(response_col).isNull().alias(f"no_{response_col}"),
            col(response_col),
        )
    ]
    return struct("assigned_ts", "driver_id", *response_fields)


def number_offers(attempts: DataFrame) -> DataFrame:
    """Deduplicate offers and add `assignment_attempt`, a 1-based sequence number within each order."""
    offers = deduplicate_offers(attempts).withColumn("offer", _offer_sort_key())
    sequenced_offers = with_sequence_metrics(
        offers, ["order_id"], "offer", slice_by=time_bucket_start("assigned_ts", HOUR)
    )
    return sequenced_offers.select(
        *offers.columns, (col("preceding") + 1).cast("int").alias("assignment_attempt")
    )


def build_assignment_facts(
    attempts: DataFrame,
    pings: DataFrame,
    events: DataFrame,
    rule: GhostingRule = DEFAULT_GHOSTING_RULE,
) -> DataFrame:
    """Build one row per offer, numbered within its order.

    The order's pickup arrival and drop-off times are attributed only to its last accepted offer.
    `assignment_id` is a hash of the offer's own fields, so it is stable when an earlier offer arrives late.
    """
    offers = deduplicate_offers(attempts).withColumn("offer", _offer_sort_key())
    last_accepted_offers = (
        offers.filter(col("accepted_ts").isNotNull())
        .groupBy("order_id")
        .agg(F.max("offer").alias("offer"))
        .join(
            get_first_status_times(events, ["ARRIVED_AT_VENDOR", "DELIVERED"]),
            "order_id",
        )
    )
    offers_with_outcomes = number_offers(attempts).join(
        last_accepted_offers, ["order_id", "offer"], "left"
    )
    assignment_id = hash_key(
        "order_id",
        "driver_id",
        *(
            key_text(format_key_timestamp(column))
            for column in _OFFER_TIMESTAMP_COLUMNS
        ),
    )
    return join_lookup(
        offers_with_outcomes,
        _find_moves_after_acceptance(offers, pings, rule),
        _ACCEPTANCE_KEY,
    ).select(
        assignment_id.alias("assignment_id"),
        "order_id",
        "driver_id",
        "assignment_attempt",
        *_OFFER_TIMESTAMP_COLUMNS,
        "first_move_ts",
        col("arrived_at_vendor_ts").alias("pickup_arrival_ts"),
        col("delivered_ts").alias("dropoff_ts"),
    )


def compute_offer_metrics(
    offers: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute acceptance rate, ghosting rate and mean time to accept. `offers` must have a `first_move_ts` column."""
    accepted_count = count("accepted_ts")
    ghosted_count = accepted_count - count("first_move_ts")
    return offers.groupBy(*by).agg(
        count("*").alias("assigned"),
        accepted_count.alias("accepted"),
        safe_divide(accepted_count, count("*")).alias("acceptance_rate"),
        ghosted_count.alias("ghosted"),
        safe_divide(ghosted_count, accepted_count).alias("ghosting_rate"),
        avg(elapsed("assigned_ts", "accepted_ts", SECOND)).alias(
            "avg_seconds_to_accept"
        ),
    )
