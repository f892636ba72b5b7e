"""Small fuzzed feeds drawn from low-cardinality values, so ties, duplicates, nulls and boundary cases are common.

Malformed strings are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.builders import write_feeds

# Timestamps cluster within 15 minutes of these day, week, month and year boundaries and job cutoffs.
_MIDNIGHTS = [
    datetime(*day, tzinfo=UTC)
    for day in [
        (2024, 12, 1),
        (2025, 1, 1),
        (2025, 3, 1),
        (2025, 3, 3),
        (2025, 3, 7),
        (2025, 3, 9),
    ]
]
_NEIGHBORHOODS = [
    "North Quay",
    "N. Quay",
    "north-quay",
    "North Quai",
    "Ward 7",
    "Ward 9",
    "Depot",
    " ",
    "?",
]


class _FeedRandom(random.Random):
    def maybe(self, *options):
        """Return a random option, or None with 8% probability."""
        return None if self.random() < 0.08 else self.choice(options)

    def instant(self) -> datetime:
        return self.choice(_MIDNIGHTS) + timedelta(minutes=2.5 * self.randint(-6, 6))

    def after(self, start: datetime) -> datetime | None:
        return self.maybe(
            *(
                start + timedelta(minutes=minutes)
                for minutes in (-5, 0, 1, 5, 10, 30, 45, 60, 90)
            )
        )

    def order_id(self) -> int | None:
        return self.maybe(1, self.randrange(160), self.randrange(160))

    def money(self) -> str | None:
        return self.maybe("0", "5", "20", "50", "-5", "19.9999")

    def repeated(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)


def _add_lineage(rows: list[dict], rng: _FeedRandom) -> list[dict]:
    return [
        row | {"source_file": rng.choice("aBc"), "source_row_number": row_number}
        for row_number, row in enumerate(rows, 1)
    ]


def _random_ping(rng: _FeedRandom) -> dict:
    ping_ts = rng.instant()
    return {
        "driver_id": rng.maybe(1, 1, 1, 1, 1, 1, 2, 2, 3),
        "ping_ts": rng.maybe(
            ping_ts.isoformat(),
            ping_ts.isoformat(),
            f" {ping_ts:%Y-%m-%d %H:%M:%S}",
            "no fix",
        ),
        "latitude": rng.maybe(
            "2.4", "2.400004", "2.400005", "2.4004", "2.401", "2.43", "0", "NaN"
        ),
        "longitude": rng.maybe("0", "-0.000004", "0.0001", "-0.0001", "-200"),
        "battery_level": rng.maybe("64", "", "64%"),
        "ingested_at": ping_ts
        + timedelta(hours=rng.choice([-1, 0, 1, 1, 1, 24, 48, 200])),
    }


def _random_basket(rng: _FeedRandom) -> str | None:
    quantity = rng.maybe(1, "2", "many")
    price = rng.maybe(5, "20.00", 500, "ask")
    layouts = [
        {
            "items": [{"name": "Stew", "qty": quantity, "price": price}]
            * rng.randrange(3)
        },
        {
            "cart": {
                "lines": [
                    {
                        "title": None,
                        "quantity": quantity,
                        "unit_price": price,
                        "discount": rng.maybe(5),
                    }
                ]
            }
        },
        {
            "basket": [
                {
                    "product": {"name": ""},
                    "count": quantity,
                    "price_minor": price,
                    "extras": ["hot", "hot"],
                }
            ]
        },
        {"note": rng.maybe("ring", {"text": [True]})},
    ]
    return rng.maybe(*map(json.dumps, layouts), '{"items": [{"na', "[]")


def _random_order(rng: _FeedRandom, order_id: int) -> dict:
    created_at = rng.instant()
    timestamp_cols = (
        "accepted_at",
        "arrived_at_vendor_at",
        "picked_up_at",
        "delivered_at",
    )
    amount_cols = (
        "subtotal_amount",
        "delivery_fee",
        "small_order_surcharge",
        "discount_amount",
    )
    return {
        "order_id": order_id,
        "customer_id": rng.maybe(*range(40)),
        "vendor_id": rng.maybe(1, 1, *range(7)),
        "driver_id": rng.maybe(1, 2, 3, 4),
        "created_at": created_at,
        **{column: rng.after(created_at) for column in timestamp_cols},
        "cancelled_at": rng.choice([None, rng.after(created_at)]),
        "status": rng.maybe("DELIVERED", "delivered "),
        **{column: rng.money() for column in amount_cols},
        "dropoff_geo_area_id": rng.maybe(1, 2, 99),
        "order_details": _random_basket(rng),
    }


def _random_status_event(rng: _FeedRandom) -> dict:
    statuses = (
        "PLACED",
        "ACCEPTED",
        "COOKING",
        "ARRIVED_AT_VENDOR",
        "READY",
        "PICKED_UP",
        "DELIVERED",
        "CANCELLED",
    )
    return {
        "order_id": rng.order_id(),
        "status": rng.maybe(*statuses, "accepted", " READY", "ON_HOLD"),
        "status_ts": rng.after(rng.instant()),
        "ingested_at": rng.choice(_MIDNIGHTS),
        "source_file": rng.choice("aBc"),
    }


def _random_offer(rng: _FeedRandom) -> dict:
    assigned_ts = rng.instant()
    responses = {
        column: rng.choice([None, rng.after(assigned_ts)])
        for column in ("accepted_ts", "rejected_ts")
    }
    offer = {
        "order_id": rng.order_id(),
        "driver_id": rng.maybe(1, 2, 3),
        "assigned_ts": rng.maybe(assigned_ts),
    }
    return offer | responses


def _random_settlement_line(rng: _FeedRandom) -> dict:
    order_id = rng.randrange(200)
    amount = rng.choice([5, 20, 25, 50, 55, rng.randrange(300)])
    raw_amounts = (
        f"{amount}",
        f"XTS {amount}.00",
        f"({amount})",
        f"{amount}.01",
        f"-{amount}",
        "1.2.3",
    )
    return {
        "settlement_date": rng.maybe(
            *(f"{date(2025, 3, 1) + timedelta(days)}" for days in (0, 7, 8, 30, 31)),
            "soon",
        ),
        "reference_id": rng.maybe(
            f"{order_id}", f" #{order_id}", f"0{order_id}", "1", "#"
        ),
        "transaction_id": rng.maybe(f"tx{rng.randrange(200)}", " tx1 ", ""),
        "transaction_type": rng.maybe("charge", "charge", "", "Partial REFUND"),
        "currency": rng.maybe("XTS", " XTS", "xts"),
        "amount_gross": rng.maybe(*raw_amounts),
        "processor_fee": rng.maybe("0", "0.01"),
        "amount_net": rng.maybe(*raw_amounts),
    }


def _random_vendor_row(rng: _FeedRandom) -> dict:
    vendor_id = rng.maybe(*range(6))
    defaults = {
        "vendor_name": f" Pot {vendor_id}",
        "cuisine_type": "Stews",
        "commission_rate": "20%",
    }
    overrides = [
        {},
        {},
        {"commission_rate": rng.maybe("0.2", "12.345", "1", "Twenty", "tbd")},
        {"cuisine_type": rng.maybe("stews ", "", "Grill")},
    ]
    return {
        "vendor_id": vendor_id,
        **defaults,
        **rng.choice(overrides),
        "neighborhood": rng.maybe(
            *[_NEIGHBORHOODS[vendor_id or 0]] * 20, *_NEIGHBORHOODS
        ),
        "updated_at": rng.maybe(*_MIDNIGHTS[:2]),
        "go_live_date": rng.maybe(rng.instant().date()),
        "pickup_latitude": rng.maybe("2.41", "2.39"),
        "pickup_longitude": rng.maybe("0.003"),
        "ingested_at": rng.choice(_MIDNIGHTS) + timedelta(minutes=rng.choice([0, 5])),
    }


def _random_payout(rng: _FeedRandom) -> dict:
    amount_cols = (
        "driver_payout_amount",
        "driver_surge_bonus_amount",
        "customer_surge_fee",
    )
    payout = {
        "order_id": rng.order_id(),
        "driver_id": rng.maybe(1, 2),
        "paid_at": rng.maybe(*_MIDNIGHTS),
    }
    return payout | {column: rng.money() for column in amount_cols}


def _random_customer(rng: _FeedRandom, customer_id: int) -> dict:
    return {
        "customer_id": customer_id,
        "created_at": rng.maybe(rng.instant(), rng.instant() - timedelta(days=40)),
        "acquisition_channel": rng.maybe("social", " Social", ""),
        "is_test_user": rng.maybe(False, False, False, True),
    }


def _random_log_line(rng: _FeedRandom, line_number: int) -> dict:
    text = json.dumps(_random_ping(rng), default=str)
    return {
        "feed": "gps",
        "line_number": line_number,
        "line_text": rng.maybe(text, text, text[:-9], " ", "7"),
    }


def write_fuzzed_feeds(output_dir: Path, seed: int = 0) -> str:
    """Write all fuzzed feeds to `output_dir` and return its path."""
    rng = _FeedRandom(seed)
    settlement_lines = [_random_settlement_line(rng) for _ in range(300)]
    ingested_lines = [
        rng.choice(settlement_lines) | {"ingested_at": rng.choice(_MIDNIGHTS[:3])}
        for _ in range(600)
    ]
    area_defaults = {
        "latitude": "2.4",
        "longitude": "0.001",
        "spellings": ["N. Quay", "depot"],
    }
    return write_feeds(
        output_dir,
        gps_pings=rng.repeated(
            _add_lineage([_random_ping(rng) for _ in range(700)], rng)
        ),
        app_orders=[_random_order(rng, order_id) for order_id in range(150)],
        order_status_audit=rng.repeated(
            [_random_status_event(rng) for _ in range(3000)]
        ),
        assignment_attempts=rng.repeated([_random_offer(rng) for _ in range(400)]),
        settlement_lines=_add_lineage(ingested_lines, rng),
        driver_payouts=rng.repeated([_random_payout(rng) for _ in range(200)]),
        refund_clawbacks=rng.repeated(
            [
                {"order_id": rng.order_id(), "recovered_amount": rng.money()}
                for _ in range(60)
            ]
        ),
        vendor_sheet=_add_lineage([_random_vendor_row(rng) for _ in range(120)], rng),
        landing_lines=[
            _random_log_line(rng, line_number) for line_number in range(1, 100)
        ],
        app_customers=[
            _random_customer(rng, customer_id) for customer_id in range(5, 60)
        ],
        app_drivers=[
            {
                "driver_id": driver_id,
                "onboarding_date": rng.maybe(date(2024, 11, 30), date(2024, 12, 2)),
            }
            | {
                "vehicle_type": rng.maybe("bicycle"),
                "home_area": rng.maybe(*_NEIGHBORHOODS),
            }
            for driver_id in range(6)
        ],
        geo_areas=[
            {"geo_area_id": 1, "neighborhood_canonical": "North Quay", **area_defaults},
            {"geo_area_id": 2, "neighborhood_canonical": "Depot", **area_defaults},
            {
                "geo_area_id": 3,
                "neighborhood_canonical": "Ward 7",
                "latitude": "2.42",
                "longitude": "-0.002",
            },
            {"geo_area_id": 4, "neighborhood_canonical": "Ward 9", "latitude": "2.4"},
        ],
    )
