"""Tests for parsing order JSON with schema drift. The malformed documents are synthetic test data."""

import json
from decimal import Decimal

from tests.builders import minutes_after_noon, feed, values
from tiffinlake.operators import baskets


def make_orders_with_baskets(spark, documents, **extra_fields):
    json_strings = [
        doc if doc is None or isinstance(doc, str) else json.dumps(doc)
        for doc in documents
    ]
    records = [
        {
            "order_id": order_id,
            "order_details": details,
            "created_at": minutes_after_noon(order_id),
            **extra_fields,
        }
        for order_id, details in enumerate(json_strings)
    ]
    return feed(spark, "app_orders", records)


def test_all_layouts_parse_to_the_same_item(spark):
    name = 'The "Big" bowl \N{HOT PEPPER}'
    extras = ["no salt", "extra hot"]
    documents = [
        {
            "items": [
                {"name": name, "qty": 2, "price": 14.8, "customizations": extras}
            ],
            "basket": [{}],
        },
        {
            "items": 5,
            "cart": {
                "lines": [
                    {
                        "title": name,
                        "quantity": "2",
                        "unit_price": "14.80",
                        "options": extras,
                    }
                ]
            },
        },
        {
            "basket": [
                {
                    "product": {"name": name},
                    "count": 2.0,
                    "price_minor": 1480,
                    "extras": extras,
                }
            ]
        },
    ]
    items_df = baskets.extract_basket_items(make_orders_with_baskets(spark, documents))
    actual = values(
        items_df,
        "layout",
        "item_name",
        "quantity",
        "unit_price",
        "customizations",
        "discount_amount",
    )
    assert actual == [
        (layout, name, 2, Decimal("14.8"), extras, 0) for layout in (1, 2, 3)
    ]


def test_items_with_unparseable_fields_are_retained(spark):
    malformed_items = [
        None,
        "soup",
        {"Name": "x", "qty": 1.5, "price": "ask", "customizations": "hot"},
        {"name": {}, "qty": True},
    ]
    items_df = baskets.extract_basket_items(
        make_orders_with_baskets(spark, [{"items": malformed_items}])
    )
    actual = values(
        items_df,
        "item_position",
        "item_name",
        "quantity",
        "unit_price",
        "customizations",
    )
    assert actual == [(position, None, None, None, []) for position in (1, 2, 3, 4)]


def test_orders_without_a_parseable_item_list_are_quarantined(spark):
    expected_problems = {
        None: "MISSING",
        "": "INVALID_JSON",
        '{"items": [{"name": "cut': "INVALID_JSON",
        '{"items": [{}]} trailing': "INVALID_JSON",
        '{"items": [{}]}, 1] trailing': "INVALID_JSON",
        '[{"items": [{}]}]': "INVALID_JSON",
        '{"items": "[{}]"}': "UNKNOWN_LAYOUT",
    }
    orders_df = make_orders_with_baskets(
        spark, [*expected_problems, '{"items": [], "basket": [{}]}']
    )
    assert values(
        baskets.find_unparseable_baskets(orders_df), "problem", by="order_id"
    ) == list(expected_problems.values())
    assert baskets.extract_basket_items(orders_df).isEmpty()


def test_reconciliation_results(spark):
    def make_basket(*lines):
        return {
            "basket": [
                {"count": 2, "price_minor": price, "discount_minor": discount}
                for price, discount in lines
            ]
        }

    cases = {
        "NO_ITEMS": make_basket(),
        "INCOMPLETE": make_basket((500, 0), (None, 0)),
        "CONSISTENT": make_basket((300, 100), (250, None)),
        "DISCOUNT_NOT_APPLIED": make_basket((500, 100)),
        "MISMATCH": make_basket((499, 0)),
    }
    reconciled_df = baskets.reconcile_baskets(
        make_orders_with_baskets(spark, cases.values(), subtotal_amount=10)
    )
    assert values(reconciled_df, "check_result", by="order_id") == list(cases)


def test_field_profile_counts_each_order_once_and_does_not_parse_json_in_strings(spark):
    documents = [
        {"a": [1, 2.5, None, [True]], "b.c": '{"x": 1}'},
        '{"a": 0, "a": [3]}',
        "[1]",
        None,
        '{"a": NaN}',
    ]
    profile_df = baskets.profile_json_fields(make_orders_with_baskets(spark, documents))
    assert values(
        profile_df, "json_path", "json_type", "order_count", "first_seen", "last_seen"
    ) == [
        ("$", "object", 2, minutes_after_noon(0), minutes_after_noon(1)),
        ("$", "unreadable", 3, minutes_after_noon(2), minutes_after_noon(4)),
        ("$.a", "array", 2, minutes_after_noon(0), minutes_after_noon(1)),
        ("$.a[]", "array", 1, minutes_after_noon(0), minutes_after_noon(0)),
        ("$.a[]", "null", 1, minutes_after_noon(0), minutes_after_noon(0)),
        ("$.a[]", "number", 2, minutes_after_noon(0), minutes_after_noon(1)),
        ("$.a[][]", "boolean", 1, minutes_after_noon(0), minutes_after_noon(0)),
        ("$.b.c", "string", 1, minutes_after_noon(0), minutes_after_noon(0)),
    ]


def test_field_profile_handles_deeply_nested_objects(spark):
    profile_df = baskets.profile_json_fields(
        make_orders_with_baskets(spark, ['{"k":' * 150 + "1" + "}" * 150])
    )
    assert values(profile_df.filter("json_type = 'number'"), "json_path") == [
        "$" + ".k" * 150
    ]


def test_field_profile_handles_nesting_beyond_parser_limit_and_detects_invalid_json(
    spark,
):
    def make_nested_json(innermost, suffix="}"):
        return '{"a": ' + "[" * 12_000 + innermost + "]" * 12_000 + suffix

    invalid_fragments = [
        "1 2",
        "1,",
        "01",
        "NaN",
        '{"b" 1}',
        "{1: 1}",
        '{"b": 1,}',
        '"open',
        "{]",
    ]
    documents = [
        make_nested_json('{"b\\u0041": null, "c": {}}, -1.5e+3, "]", true'),
        make_nested_json("", ""),
        make_nested_json("", "} x"),
    ]
    profile_df = baskets.profile_json_fields(
        make_orders_with_baskets(
            spark, documents + list(map(make_nested_json, invalid_fragments))
        )
    )
    collapsed_df = profile_df.selectExpr(
        "replace(json_path, '[]') AS path", "json_type", "order_count"
    )
    counts_df = collapsed_df.groupBy("path", "json_type").sum()
    assert values(counts_df, *counts_df.columns) == [
        ("$", "object", 1),
        ("$", "unreadable", 11),
        ("$.a", "array", 12_000),
        ("$.a", "boolean", 1),
        ("$.a", "number", 1),
        ("$.a", "object", 1),
        ("$.a", "string", 1),
        ("$.a.bA", "null", 1),
        ("$.a.c", "object", 1),
    ]


def test_field_profile_handles_unpaired_surrogate_and_very_large_number(spark):
    profile_df = baskets.profile_json_fields(
        make_orders_with_baskets(spark, ['{"\\ud800": ' + "9" * 5000 + "}"])
    )
    assert values(profile_df, "json_path", "json_type") == [
        ("$", "object"),
        ("$.?", "number"),
    ]
