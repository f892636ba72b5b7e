"""Tests for settlements, refunds, payouts and revenue using hand-written test data."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    minutes_after_noon,
    feed,
    create_df,
    make_settlement_line,
    values,
)
from tiffinlake.operators import refunds, revenue, settlements
from tiffinlake.operators.orders import order_headers
from tiffinlake.plans.star import StarSchema


def make_order_headers(spark, *order_ids, **overrides):
    records = [
        {"order_id": order_id, "subtotal_amount": 40, "delivery_fee": 10, **overrides}
        for order_id in order_ids
    ]
    return order_headers(feed(spark, "app_orders", records))


def make_clean_settlements(spark, lines):
    return settlements.clean_settlements(feed(spark, "settlement_lines", lines))


def make_matched_settlements(spark, lines, orders):
    return settlements.match_settlements(make_clean_settlements(spark, lines), orders)


def test_references_are_normalized(spark):
    cases = {
        " #10 01": "1001",
        "##7": "#7",
        "ab1\t": "AB1",
        "\t#7": "#7",
        "#": None,
        " ": None,
        None: None,
    }
    lines = make_clean_settlements(
        spark, [make_settlement_line(reference, 1) for reference in cases]
    )
    assert values(lines, "reference_clean", by="source_row_number") == list(
        cases.values()
    )


def test_amount_strings_are_parsed_to_decimals(spark):
    amounts = {
        "XTS 1,234.50": "1234.5",
        "-45.00": "-45",
        "(12.50)": "12.5",
        "1.234,50": "1.2345",
        "-.00005": "-0.0001",
    }
    amounts |= dict.fromkeys(["n/a", "1.2.3", "-", "50-", "9" * 15])
    lines = make_clean_settlements(
        spark, [make_settlement_line("1", text) for text in amounts]
    )
    expected = [amount and Decimal(amount) for amount in amounts.values()]
    assert values(lines, "net_amount", by="source_row_number") == expected


def test_refund_flag_and_dates(spark):
    raw_lines = [
        make_settlement_line(
            "1", 5, transaction_type="Partial REFUND", settlement_date=" 2025-01-10 "
        ),
        make_settlement_line("1", 5, amount_gross="-5", settlement_date="2025-1-10"),
        {"settlement_date": "2025-02-30"},
    ]
    actual = values(
        make_clean_settlements(spark, raw_lines),
        "is_refund",
        "settlement_date",
        by="source_row_number",
    )
    assert actual == [(True, date(2025, 1, 10)), (True, None), (False, None)]


def test_reference_must_match_order_id_exactly(spark):
    statuses = {"#7": "MATCHED", "-3": "MATCHED", None: "NO_REFERENCE"}
    statuses |= dict.fromkeys(
        ["007", "+7", "7.0", "ABC", "8", "9" * 30], "NO_ORDER_MATCH"
    )
    lines = make_matched_settlements(
        spark,
        [make_settlement_line(reference, 50) for reference in statuses],
        make_order_headers(spark, 7, -3),
    )
    assert values(lines, "match_status", by="source_row_number") == list(
        statuses.values()
    )


def test_null_fee_propagates_to_total_in_matching_but_not_in_profitability(spark):
    orders = make_order_headers(spark, 1, delivery_fee=None)
    lines = make_matched_settlements(spark, [make_settlement_line("1", 40)], orders)
    assert values(lines, "app_total_amount", "gross_discrepancy_amount") == [
        (None, None)
    ]
    assert values(
        revenue.build_profitability_mart(orders, lines), "app_total_amount"
    ) == [40]


def test_profitability(spark):
    raw_lines = [
        make_settlement_line("1", 48),
        make_settlement_line("1", -10),
        make_settlement_line("2", 24),
        make_settlement_line("2", 24),
        make_settlement_line("3", -10),
        make_settlement_line(None, 99),
    ]
    raw_lines += [
        make_settlement_line("4", 48),
        make_settlement_line("4", 10, transaction_type="refund"),
    ]
    orders = make_order_headers(spark, 1, 2, 3, 4, 5)
    mart = revenue.build_profitability_mart(
        orders, make_matched_settlements(spark, raw_lines, orders)
    )
    columns = (
        "settled_net_amount",
        "refund_net_amount",
        "app_vs_settlement_net_diff",
        "net_revenue_provisional",
    )
    expected = [
        (48, -10, 2, 38),
        (48, 0, 2, 48),
        (0, -10, 50, -10),
        (48, 10, 2, 58),
        (None, None, None, 0),
    ]
    assert values(mart, *columns, by="order_id") == expected


def test_order_revenue_and_unmatched_lines_reconcile_to_settlement_total(
    spark, sample_feeds
):
    star = StarSchema(spark, sample_feeds)
    revenue_total = (
        revenue.build_profitability_mart(star.orders, star.settlements)
        .groupBy()
        .sum("net_revenue_provisional")
    )
    unmatched_total = (
        star.settlements.filter("order_id IS NULL").groupBy().sum("net_amount")
    )
    assert (
        revenue_total.first()[0] + unmatched_total.first()[0]
        == star.clean_settlements.groupBy().sum("net_amount").first()[0]
    )


def test_split_payments_and_fees_are_not_flagged_as_discrepancies(spark):
    raw_lines = [
        make_settlement_line("1", 20),
        make_settlement_line("1", 30, amount_net="28"),
        make_settlement_line("2", "49.99"),
        make_settlement_line("3", "49.98"),
        make_settlement_line("4", 51),
    ]
    discrepancies = settlements.find_price_discrepancies(
        make_matched_settlements(
            spark, raw_lines, make_order_headers(spark, 1, 2, 3, 4)
        )
    )
    assert values(discrepancies, "order_id", "direction") == [
        (3, "UNDERPAID"),
        (4, "OVERPAID"),
    ]


def test_match_is_proposed_only_when_exactly_one_unpaid_candidate_exists(spark):
    orders = make_order_headers(spark, 1, 2).union(
        make_order_headers(spark, 3, created_at=minutes_after_noon(days=2))
    )
    settlement_dates = ["2025-01-07", "2025-01-08", "2025-01-15", "2025-01-16", None]
    raw_lines = [
        make_settlement_line("2", 50),
        *(
            make_settlement_line(None, 50, settlement_date=day)
            for day in settlement_dates
        ),
    ]
    proposals = settlements.propose_order_matches(
        make_matched_settlements(spark, raw_lines, orders), orders
    )
    actual = values(
        proposals, "candidate_orders", "proposed_order_id", by="source_row_number"
    )
    assert actual == [(0, None), (1, 1), (2, None), (1, 3), (0, None)]


def test_refunds_are_linked_by_highest_priority_match_rule(spark):
    charges = [
        make_settlement_line("1", 11, transaction_id="a"),
        make_settlement_line("2", 22, transaction_id="b"),
        make_settlement_line("3", 22, transaction_id="b"),
    ]
    charges += [
        make_settlement_line("1", 11, transaction_id="a"),
        make_settlement_line("X", 33),
        make_settlement_line(None, 44),
    ]
    cases = [
        (make_settlement_line("3", -11, transaction_id="a"), ("OWN_REFERENCE", "3", 3)),
        (
            make_settlement_line("9", -22, transaction_id="a"),
            ("TRANSACTION_ID", "1", 1),
        ),
        (
            make_settlement_line(None, -11, transaction_id="b"),
            ("AMBIGUOUS", None, None),
        ),
        (
            make_settlement_line(
                None, 11, transaction_type="refund", settlement_date="2025-02-09"
            ),
            ("AMOUNT", "1", 1),
        ),
        (
            make_settlement_line(None, -11, settlement_date="2025-02-10"),
            ("NONE", None, None),
        ),
        (
            make_settlement_line(None, -11, settlement_date="2025-01-09"),
            ("NONE", None, None),
        ),
        (make_settlement_line(None, -11, currency="xts"), ("NONE", None, None)),
        (make_settlement_line(None, -22), ("AMBIGUOUS", None, None)),
        (make_settlement_line(None, -33), ("AMOUNT", "X", None)),
        (make_settlement_line(None, -44), ("NONE", None, None)),
    ]
    orders = make_order_headers(spark, 1, 2, 3)
    links = refunds.link_refunds(
        make_matched_settlements(
            spark, charges + [refund for refund, _ in cases], orders
        ),
        orders,
    )
    actual = values(
        links,
        "link_method",
        "original_reference",
        "order_id",
        "refund_net_amount",
        by="source_row_number",
    )
    assert [row[:3] for row in actual] == [link for _, link in cases]
    assert all(row[3] < 0 for row in actual)


def test_over_recovery_on_one_order_does_not_offset_another(spark):
    links = create_df(
        spark,
        "order_id bigint, refund_net_amount decimal(18,4)",
        [(1, -10), (2, -10), (None, -5)],
    )
    clawback_rows = [(1, 25), (2, 4), (2, 4), (None, 5), (3, 99)]
    clawbacks = create_df(
        spark, "order_id bigint, recovered_amount decimal(18,4)", clawback_rows
    )
    recovery = refunds.compute_refund_recovery(
        links, make_order_headers(spark, 1, 2, 3, vendor_id=9), clawbacks
    )
    assert values(recovery, *recovery.columns) == [
        (None, 1, 5, 0, 5),
        (9, 2, 20, 29, 6),
    ]


def test_multiple_settlement_lines_and_payouts_do_not_cause_join_fanout(spark):
    orders = make_order_headers(spark, 1)
    mart = revenue.build_profitability_mart(
        orders,
        make_matched_settlements(
            spark,
            [make_settlement_line("1", 20), make_settlement_line("1", 30)],
            orders,
        ),
    )
    payout = {"order_id": 1, "driver_payout_amount": 12, "driver_surge_bonus_amount": 3}
    payouts = feed(
        spark,
        "driver_payouts",
        [payout, payout, {"order_id": 1, "driver_payout_amount": -2}],
    )
    assert values(
        revenue.net_revenue(mart, payouts), "driver_payout_amount", "net_revenue"
    ) == [(10, 37)]


def test_payout_issues(spark):
    orders = make_order_headers(
        spark, 1, 2, 3, driver_id=5, delivered_at=minutes_after_noon(30)
    ).union(make_order_headers(spark, 4, 5))
    order_driver_pairs = [
        (1, 5),
        (1, None),
        (2, 5),
        (2, 6),
        (4, 5),
        (9, 5),
        (None, 5),
        (None, 6),
    ]
    payouts = feed(
        spark,
        "driver_payouts",
        [
            {"order_id": order_id, "driver_id": driver_id}
            for order_id, driver_id in order_driver_pairs
        ],
    )
    assert values(
        revenue.find_payout_issues(payouts, orders), "order_id", "issue", "payout_rows"
    ) == [
        (None, "UNKNOWN_ORDER", 2),
        (2, "WRONG_DRIVER", 2),
        (3, "UNPAID", 0),
        (4, "NOT_DELIVERED", 1),
        (9, "UNKNOWN_ORDER", 1),
    ]


def test_band_lower_bound_is_inclusive_and_loss_share_excludes_unsettled_orders(spark):
    schema = (
        "order_value_app decimal(18,4), is_settled boolean, net_revenue decimal(28,4)"
    )
    revenue_df = create_df(
        spark,
        schema,
        [
            (-1, True, -3),
            (10, True, 0),
            (10, False, -8),
            (30, False, -8),
            (None, True, 2),
        ],
    )
    bands = revenue.compute_margins_by_value_band(revenue_df, edges=(10, 30))
    assert values(bands, "value_band", "loss_share") == [
        ("10-30", 0),
        ("30+", None),
        ("<10", 1),
        ("UNKNOWN", 0),
    ]
    with pytest.raises(ValueError, match="rising order"):
        revenue.compute_margins_by_value_band(revenue_df, edges=(30, 10))
