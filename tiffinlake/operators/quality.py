"""Data quality checks for raw feeds and for the grain of output tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tiffinlake.functions.geo import is_valid_position
from tiffinlake.functions.measures import null_to_zero
from tiffinlake.functions.text import parse_timestamp
from tiffinlake.functions.time import SECOND, elapsed
from tiffinlake.operators.events import (
    ALL_MILESTONES,
    get_first_status_times,
    is_complete_event,
    time_column,
)
from tiffinlake.operators.pings import parse_readings


class DataQualityError(ValueError):
    """Raised when data violates a table's constraints. The table is left unchanged."""


def count_rows_and_duplicate_keys(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return one row with `row_count` and `repeated_keys`, the number of duplicated keys (null if `grain` is empty)."""
    if not grain:
        return df.agg(
            count("*").alias("row_count"),
            lit(None).cast("bigint").alias("repeated_keys"),
        )
    if "source_row_number" in grain:
        bitmap_result = _check_uniqueness_by_bitmap(df, grain, "source_row_number")
        if bitmap_result.is_unique:
            metrics = {"row_count": bitmap_result.row_count, "repeated_keys": 0}
            return df.sparkSession.range(1).select(
                *(
                    lit(value).cast("bigint").alias(name)
                    for name, value in metrics.items()
                )
            )
    key_counts = df.groupBy(*grain).count()
    return key_counts.agg(
        null_to_zero(F.sum("count")).alias("row_count"),
        count_if(col("count") > 1).alias("repeated_keys"),
    )


def _check_uniqueness_by_bitmap(
    df: DataFrame, grain: Sequence[str], row_number_col: str
) -> Row:
    """Return `row_count` and `is_unique`, true only if the grain is provably unique. Null row numbers are inconclusive.

    Each block of 64 consecutive row numbers is packed into one bitmap, which greatly reduces the rows to shuffle.
    """
    bitmap_counts = df.groupBy(
        *(key for key in grain if key != row_number_col), shiftright(row_number_col, 6)
    ).agg(
        count("*").alias("rows"),
        expr(f"bit_count(bit_or(shiftleft(1L, int({row_number_col} & 63))))").alias(
            "numbers"
        ),
    )
    is_unique = bool_and(col("rows").eqNullSafe(col("numbers")))
    return bitmap_counts.agg(
        F.sum("rows").alias("row_count"), is_unique.alias("is_unique")
    ).first()


def raise_on_violations(violations: DataFrame, rule: str) -> None:
    """Raise `DataQualityError` with the `rule` description and a few sample rows if `violations` is not empty."""
    examples = violations.take(5)
    if examples:
        raise DataQualityError(
            f"{rule}, but found {[example.asDict() for example in examples]}"
        )


def validate_order_dump(orders: DataFrame) -> None:
    """Validate that every order has a unique, non-null `order_id` and a non-null `created_at`."""
    id_counts = orders.groupBy("order_id").agg(
        count("*").alias("rows"), count("created_at").alias("created_times")
    )
    is_valid = (
        col("order_id").isNotNull() & (col("rows") == 1) & (col("created_times") == 1)
    )
    raise_on_violations(
        id_counts.filter(~is_valid),
        "Every order needs a unique order_id and a created_at",
    )


def validate_vendor_dimension(dimension: DataFrame) -> None:
    """Validate that every vendor has exactly one current version and every version has a unique surrogate key."""
    key_entries = array(
        struct(
            lit("vendor_id").alias("key"),
            col("vendor_id").alias("id"),
            col("is_current").alias("counts"),
        ),
        struct(
            lit("vendor_sk").alias("key"),
            col("vendor_sk").alias("id"),
            lit(True).alias("counts"),
        ),
    )
    version_counts = (
        dimension.select(inline(key_entries))
        .groupBy("key", "id")
        .agg(count_if("counts").alias("versions"))
    )
    raise_on_violations(
        version_counts.filter(col("versions") != 1),
        "Every vendor needs one current version and unique keys",
    )


def _count_failures(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    weight: Column | None = None,
) -> DataFrame:
    """Count checked and failed rows per check. `weight` is the number of raw rows that each input row represents."""
    weight = lit(1) if weight is None else weight
    results = [
        struct(
            lit(name).alias("check_name"),
            null_to_zero(F.sum(weight)).alias("checked_rows"),
            null_to_zero(F.sum(when(condition, weight))).alias("failed_rows"),
        )
        for name, condition in failure_conditions.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def run_ping_checks(raw_pings: DataFrame) -> DataFrame:
    """Count raw pings with an invalid timestamp, a null driver or invalid coordinates."""
    failure_conditions = {
        "ping_no_time": parse_timestamp(col("ping_ts")).isNull(),
        "ping_no_driver": col("driver_id").isNull(),
        "ping_bad_position": ~is_valid_position(col("latitude"), col("longitude")),
    }
    return _count_failures(raw_pings.withColumns(parse_readings()), failure_conditions)


def run_order_checks(orders: DataFrame, vendor_sheet: DataFrame) -> DataFrame:
    """Count orders that were delivered before creation, are both delivered and cancelled, or have an unknown vendor."""
    order_counts = orders.groupBy(
        "vendor_id",
        (col("delivered_at") < col("created_at")).alias("is_early"),
        (col("delivered_at").isNotNull() & col("cancelled_at").isNotNull()).alias(
            "has_both"
        ),
    ).count()
    known_vendors = vendor_sheet.select(
        "vendor_id", lit(True).alias("is_listed")
    ).distinct()
    failure_conditions = {
        "order_delivered_early": col("is_early"),
        "order_two_outcomes": col("has_both"),
        "order_unknown_vendor": col("is_listed").isNull(),
    }
    return _count_failures(
        order_counts.join(known_vendors, "vendor_id", "left"),
        failure_conditions,
        col("count"),
    )


def run_event_checks(status_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Count status log rows that are incomplete or reference an unknown order."""
    event_counts = status_log.groupBy(
        "order_id", is_complete_event().alias("is_complete")
    ).count()
    known_orders = orders.select("order_id", lit(True).alias("is_known"))
    failure_conditions = {
        "event_incomplete": ~col("is_complete"),
        "event_unknown_order": col("order_id").isNotNull() & col("is_known").isNull(),
    }
    return _count_failures(
        event_counts.join(known_orders, "order_id", "left"),
        failure_conditions,
        col("count"),
    )


def run_settlement_checks(clean_lines: DataFrame) -> DataFrame:
    """Count settlement lines with a missing reference, amounts that do not reconcile, or a duplicate ID."""
    failure_conditions = {
        "line_no_reference": col("reference_clean").isNull(),
        "line_bad_sum": col("gross_amount") - col("processor_fee") != col("net_amount"),
    }
    id_counts = clean_lines.groupBy("settlement_line_id").count()
    duplicate_check = _count_failures(
        id_counts, {"line_repeated_id": col("count") > 1}, col("count")
    )
    return _count_failures(clean_lines, failure_conditions).unionByName(duplicate_check)


def run_vendor_checks(clean_sheet: DataFrame) -> DataFrame:
    """Count sheet rows with a null or out-of-range commission rate, or a vendor duplicated within the same sync."""
    rate = col("commission_rate_decimal")
    vendor_counts = clean_sheet.groupBy("vendor_id", "ingested_at").count()
    is_duplicate = col("vendor_id").isNotNull() & (col("count") > 1)
    duplicate_check = _count_failures(
        vendor_counts, {"vendor_repeated": is_duplicate}, col("count")
    )
    return _count_failures(
        clean_sheet, {"vendor_bad_rate": rate.isNull() | ~rate.between(0, 1)}
    ).unionByName(duplicate_check)


def compare_milestone_times(
    orders: DataFrame, events: DataFrame, tolerance: timedelta = 60 * SECOND
) -> DataFrame:
    """Reconcile timestamps between the order dump and the status log, reporting coverage and mismatches per milestone."""

    def compare_milestone(status: str, column: str) -> Column:
        in_orders = col(column).isNotNull()
        in_log = col(time_column(status)).isNotNull()
        gap_seconds = F.abs(elapsed(column, time_column(status), SECOND))
        return struct(
            lit(status).alias("milestone"),
            count_if(in_orders & in_log).alias("in_both"),
            count_if(in_orders & ~in_log).alias("only_in_orders"),
            count_if(~in_orders & in_log).alias("only_in_log"),
            count_if(~in_orders & ~in_log).alias("in_neither"),
            count_if(gap_seconds > tolerance / SECOND).alias("disagreeing"),
            F.max(gap_seconds).alias("max_gap_seconds"),
        )

    comparisons = array(
        *(
            compare_milestone(status, column)
            for status, column in ALL_MILESTONES.items()
        )
    )
    joined = orders.join(
        get_first_status_times(events, ALL_MILESTONES), "order_id", "left"
    )
    return joined.agg(comparisons.alias("comparisons")).select(inline("comparisons"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one scan: exact null count and approximate distinct count (under 1% standard error)."""

    def profile_column(name: str) -> Column:
        column = df[name]
        sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), 14)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(array(*map(profile_column, df.columns)).alias("profiles")).select(
        inline("profiles")
    )
