"""Tests for vendor sheet cleaning, SCD Type 2 history and neighborhood mapping."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import minutes_after_noon, feed, create_df, make_vendor_row, values
from tiffinlake.operators import areas, vendors
from tiffinlake.operators.quality import DataQualityError, validate_vendor_dimension


def detect_vendor_changes(spark, sheet_rows):
    return vendors.detect_changes(
        vendors.clean_vendors(feed(spark, "vendor_sheet", sheet_rows))
    )


def test_parses_commission_rates(spark):
    numeric_cases = {
        "20%": "0.2",
        " 20 % ": "0.2",
        "0.2": "0.2",
        "20": "0.2",
        "1": "1",
        "1.5": "0.015",
        "150": "1.5",
    }
    numeric_cases |= {
        "-5%": "-0.05",
        "1.0000001": "0.01",
        "0.0000005": "0.000001",
        "12.34565%": "0.123457",
    }
    word_cases = {
        "Twenty": "0.2",
        "twenty-Five": "0.25",
        " ninety nine percent ": "0.99",
        "zero": "0",
        "one": "0.01",
    }
    invalid_cases = [
        ".2",
        "-5",
        "%",
        "abc%",
        "12,5",
        "100000",
        "twenty  five",
        "twenty ten",
        "hundred",
        "20\n",
    ]
    expected = {
        text: (Decimal(rate), "NUMERIC") for text, rate in numeric_cases.items()
    }
    expected |= {text: (Decimal(rate), "WORD") for text, rate in word_cases.items()}
    expected |= dict.fromkeys(invalid_cases, (None, "UNREADABLE")) | dict.fromkeys(
        [None, "", "  "], (None, "MISSING")
    )
    rates_df = vendors.recover_commissions(
        feed(spark, "vendor_sheet", [{"commission_rate": text} for text in expected])
    )
    actual = values(
        rates_df, "commission_rate_decimal", "rate_source", by="source_row_number"
    )
    assert dict(zip(expected, actual)) == expected


def test_normalizes_neighborhood_names(spark):
    cases = {
        " North Quay ": "north quay",
        "N. Quay": "n quay",
        "North-Quay": "northquay",
        "Quay .": "quay ",
        None: "",
    }
    cases["N\N{LATIN SMALL LETTER E WITH ACUTE}w\N{NO-BREAK SPACE}Quay"] = "nwquay"
    cleaned_df = vendors.clean_vendors(
        feed(spark, "vendor_sheet", [{"neighborhood": text} for text in cases])
    )
    assert values(cleaned_df, "neighborhood_canonical", by="source_row_number") == list(
        cases.values()
    )


def test_scd2_tracks_vendor_update_deactivation_and_reactivation(spark):
    unchanged_rows = [make_vendor_row(2, sync) for sync in range(6)]
    changed_rows = [
        make_vendor_row(1, 0),
        make_vendor_row(1, 1, go_live_date=date(2025, 1, 1)),
        make_vendor_row(1, 2, commission_rate="25%"),
        make_vendor_row(1, 5, commission_rate="25%"),
        make_vendor_row(None, 6),
    ]
    changes_df = detect_vendor_changes(spark, unchanged_rows + changed_rows)
    assert values(changes_df, "vendor_id", "valid_from", "change_type") == [
        (1, minutes_after_noon(days=0), "NEW"),
        (1, minutes_after_noon(days=2), "CHANGED"),
        (1, minutes_after_noon(days=3), "DEACTIVATED"),
        (1, minutes_after_noon(days=5), "CHANGED"),
        (2, minutes_after_noon(days=0), "NEW"),
    ]
    versions_df = vendors.apply_scd2_changes(changes_df).filter("vendor_id = 1")
    assert values(
        versions_df,
        "valid_to",
        "is_current",
        "commission_rate_decimal",
        by="valid_from",
    ) == [
        (minutes_after_noon(days=2), False, Decimal("0.2")),
        (minutes_after_noon(days=3), False, Decimal("0.25")),
        (minutes_after_noon(days=5), False, None),
        (None, True, Decimal("0.25")),
    ]


def test_deduplication_keeps_latest_vendor_row_per_sync(spark):
    sheet_rows = [
        make_vendor_row(1, 0, vendor_name="edited", updated_at=minutes_after_noon(-5)),
        make_vendor_row(1, 0, vendor_name="undated"),
        make_vendor_row(2, 0, vendor_name="upper row"),
        make_vendor_row(2, 0, vendor_name="lower row"),
    ]
    assert values(detect_vendor_changes(spark, sheet_rows), "vendor_name") == [
        "edited",
        "lower row",
    ]


def test_as_of_join_selects_effective_version_including_same_day_changes(spark):
    sheet_rows = [
        make_vendor_row(1, 0, vendor_name="first"),
        make_vendor_row(1, 0, vendor_name="second", ingested_at=minutes_after_noon(15)),
        make_vendor_row(2, 3),
    ]
    order_times = [
        minutes_after_noon(microseconds=-1),
        minutes_after_noon(0),
        minutes_after_noon(15, microseconds=-1),
        minutes_after_noon(15),
        minutes_after_noon(days=1),
        minutes_after_noon(days=400),
    ]
    orders = [
        {"order_id": order_id, "vendor_id": 1, "created_at": created_at}
        for order_id, created_at in enumerate(order_times)
    ]
    orders += [{"order_id": 8, "vendor_id": 7}, {"order_id": 9}]
    dimension_df = vendors.apply_scd2_changes(detect_vendor_changes(spark, sheet_rows))
    facts_df = feed(spark, "app_orders", orders)
    joined_df = vendors.join_vendors_as_of(
        facts_df, dimension_df, "created_at", "vendor_name", "is_active"
    )
    unmatched = (None, None)
    first = ("first", True)
    second = ("second", True)
    expected = [
        unmatched,
        first,
        first,
        second,
        second,
        (None, False),
        unmatched,
        unmatched,
    ]
    assert values(joined_df, "vendor_name", "is_active", by="order_id") == expected


@pytest.mark.parametrize(
    "versions",
    [[(1, 1, True), (2, 1, True)], [(1, 1, False)], [(1, 1, True), (1, 2, True)]],
)
def test_invalid_vendor_dimension_is_rejected(spark, versions):
    with pytest.raises(DataQualityError):
        validate_vendor_dimension(
            create_df(
                spark,
                "vendor_sk bigint, vendor_id bigint, is_current boolean",
                versions,
            )
        )


def test_vendors_map_to_areas_by_any_known_spelling(spark):
    area_rows = [
        {
            "geo_area_id": 1,
            "neighborhood_canonical": "North Quay",
            "spellings": ["N. Quay", "depot", "...", None],
        },
        {"geo_area_id": 2, "neighborhood_canonical": "Depot"},
    ]
    raw_names = ["n quay", "DEPOT", "?", "Nowhere"]
    sheet_rows = [
        make_vendor_row(vendor_id, 0, neighborhood=text)
        for vendor_id, text in enumerate(raw_names)
    ]
    sheet_rows.append(make_vendor_row(3, 1, neighborhood="X."))
    dimension_df = vendors.apply_scd2_changes(detect_vendor_changes(spark, sheet_rows))
    mapped_df = areas.vendor_areas(
        dimension_df, areas.build_spelling_mapping(feed(spark, "geo_areas", area_rows))
    )
    actual = values(mapped_df, "geo_area_id", "neighborhood_canonical", by="vendor_id")
    assert actual == [(1, "North Quay"), (1, "North Quay"), (None, ""), (None, "x")]


def test_spellings_cluster_transitively_but_not_across_digit_edits_or_transpositions(
    spark,
):
    long_name = "harbour" * 300
    raw_names = [
        "Quay",
        "quay.",
        "Quai",
        "Qua",
        "Kuai",
        "Ward 7",
        "Ward 9",
        "Wart 7",
        "Ward",
        "ab",
        "ba",
        "",
        None,
    ]
    raw_names += [long_name, long_name + "s"]
    clusters_df = areas.cluster_spellings(
        create_df(spark, "neighborhood string", [(text,) for text in raw_names])
    )
    expected_clusters = {
        "quay": ["quay", "quai", "qua", "kuai"],
        "ward7": ["ward7", "wart7"],
        long_name: raw_names[-2:],
    }
    expected_clusters |= {
        singleton: [singleton] for singleton in ("ward9", "ward", "ab", "ba")
    }
    expected = sorted(
        (spelling, name, len(members))
        for name, members in expected_clusters.items()
        for spelling in members
    )
    assert values(clusters_df, "spelling", "group_spelling", "group_size") == expected
