"""Parse order JSON whose layout changes without notice: extract items, profile schema drift and reconcile totals."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline_outer,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    transform,
    try_variant_get,
    when,
)

from tiffinlake.functions.json_text import (
    extract_json_fields,
    parse_json_object,
    scalar_text,
)
from tiffinlake.functions.measures import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    sum_money,
    null_to_zero,
)
from tiffinlake.functions.text import with_pushdown_barrier, parse_decimal


@dataclass(frozen=True)
class BasketLayout:
    """JSON paths of the item array and of each item field for one version of the order schema."""

    items: str
    name: str
    quantity: str
    price: str
    customizations: str
    discount: str | None
    in_hundredths: bool = False


# Known layouts by version. If a document matches several, the first takes precedence.
BASKET_LAYOUTS = {
    1: BasketLayout("items", "name", "qty", "price", "customizations", None),
    2: BasketLayout(
        "cart.lines", "title", "quantity", "unit_price", "options", "discount"
    ),
    3: BasketLayout(
        "basket",
        "product.name",
        "count",
        "price_minor",
        "extras",
        "discount_minor",
        in_hundredths=True,
    ),
}


def _with_parsed_details(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "document", with_pushdown_barrier(parse_json_object(col("order_details")))
    )


def _extract_item_array(layout: BasketLayout) -> Column:
    return try_variant_get("document", f"$.{layout.items}", "array<variant>")


def _with_layout(orders: DataFrame) -> DataFrame:
    layout_matches = [
        when(_extract_item_array(layout).isNotNull(), version)
        for version, layout in BASKET_LAYOUTS.items()
    ]
    return _with_parsed_details(orders).withColumn("layout", coalesce(*layout_matches))


def _coalesce_by_layout(extractor: Callable[[BasketLayout], Column]) -> Column:
    return coalesce(
        *(
            when(col("layout") == version, extractor(layout))
            for version, layout in BASKET_LAYOUTS.items()
        )
    )


def _extract_item_field(field: str, data_type: str) -> Column:
    def extract(layout: BasketLayout) -> Column:
        path = getattr(layout, field)
        return try_variant_get("item", f"$.{path}", data_type) if path else lit(None)

    return _coalesce_by_layout(extract)


def _parse_amount(text: Column) -> Column:
    in_hundredths = col("layout").isin(
        [version for version, layout in BASKET_LAYOUTS.items() if layout.in_hundredths]
    )
    scaled = (parse_decimal(text, "decimal(18,2)") * lit(Decimal("0.01"))).cast(
        MONEY_TYPE
    )
    return when(in_hundredths, scaled).otherwise(parse_decimal(text, MONEY_TYPE))


def _explode_items(orders: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode orders to one row per item. An order with no items yields one row with a null `item_position`."""
    numeric_fields = {
        field: _extract_item_field(field, "string")
        for field in ("quantity", "price", "discount")
    }
    raw_items = (
        _with_layout(orders)
        .select(
            *passthrough_cols,
            "layout",
            posexplode_outer(_coalesce_by_layout(_extract_item_array)).alias(
                "index", "item"
            ),
        )
        .withColumns({"name": _extract_item_field("name", "variant"), **numeric_fields})
    )
    quantity_text = regexp_extract("quantity", r"^ *([+-]?\d+)(?:\.0*)? *\z", 1)
    customizations = array_compact(
        transform(_extract_item_field("customizations", "array<variant>"), scalar_text)
    )
    return raw_items.select(
        *passthrough_cols,
        (col("index") + 1).alias("item_position"),
        "layout",
        scalar_text(col("name")).alias("item_name"),
        quantity_text.try_cast("int").alias("quantity"),
        _parse_amount(col("price")).alias("unit_price"),
        coalesce(customizations, array()).alias("customizations"),
        null_to_zero(_parse_amount(col("discount"))).alias("discount_amount"),
    )


def extract_basket_items(orders: DataFrame) -> DataFrame:
    """Return one row per order item, normalized to a common schema across layouts."""
    return _explode_items(orders, "order_id").filter(col("item_position").isNotNull())


def find_unparseable_baskets(orders: DataFrame) -> DataFrame:
    """Return the orders whose items cannot be parsed, with their raw JSON and a `problem` code."""
    problem = (
        when(col("order_details").isNull(), "MISSING")
        .when(col("document").isNull(), "INVALID_JSON")
        .otherwise("UNKNOWN_LAYOUT")
    )
    unparseable = _with_layout(orders).filter(col("layout").isNull())
    return unparseable.select("order_id", problem.alias("problem"), "order_details")


def reconcile_baskets(orders: DataFrame) -> DataFrame:
    """Compare each order's subtotal with the sum of its line totals, net of item discounts."""
    line_total = col("quantity") * col("unit_price")
    all_priced = count(line_total) == count("*")
    totals = (
        _explode_items(orders, "order_id", "subtotal_amount")
        .groupBy("order_id", "subtotal_amount")
        .agg(
            count("item_position").alias("item_count"),
            when(all_priced, sum_money(line_total)).alias("items_gross"),
            sum_money("discount_amount").alias("item_discounts"),
        )
    )
    subtotal = col("subtotal_amount")
    gross = col("items_gross")
    difference = (subtotal - gross + col("item_discounts")).cast(MONEY_TOTAL_TYPE)
    check_result = (
        when(col("item_count") == 0, "NO_ITEMS")
        .when(difference.isNull(), "INCOMPLETE")
        .when(difference == 0, "CONSISTENT")
        .when(subtotal == gross, "DISCOUNT_NOT_APPLIED")
        .otherwise("MISMATCH")
    )
    return totals.withColumns({"difference": difference, "check_result": check_result})


def profile_json_fields(orders: DataFrame) -> DataFrame:
    """Return the order count and first-seen and last-seen timestamps for each observed JSON path and type."""
    unreadable_marker = array(
        struct(lit("$").alias("json_path"), lit("unreadable").alias("json_type"))
    )
    return (
        orders.select(
            "created_at",
            inline_outer(
                coalesce(extract_json_fields(col("order_details")), unreadable_marker)
            ),
        )
        .groupBy("json_path", "json_type")
        .agg(
            count("*").alias("order_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
