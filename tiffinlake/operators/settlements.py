"""Clean the payment processor's settlement lines, match them to orders and reconcile the amounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    regexp_replace,
    sequence,
    struct,
    to_date,
    trim,
    upper,
    when,
    xxhash64,
)

from tiffinlake.functions.keys import hash_key, key_text
from tiffinlake.functions.measures import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    sum_money,
    null_to_zero,
    safe_divide,
)
from tiffinlake.functions.text import empty_to_null, parse_date, trim_to_null
from tiffinlake.functions.time import week_start
from tiffinlake.operators.joins import join_lookup
from tiffinlake.operators.ordering import with_sequence_metrics
from tiffinlake.operators.orders import app_total
from tiffinlake.sources.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    FILE_KEY_COLUMNS,
    LINEAGE_COLUMNS,
    SETTLEMENT_FIELDS,
)

# Maps each cleaned amount column to its raw source field.
_AMOUNT_COLUMN_MAPPING = {
    "gross_amount": "amount_gross",
    "processor_fee": "processor_fee",
    "net_amount": "amount_net",
}
_TEXT_COLUMNS = ("transaction_id", "transaction_type", "currency")
_DESCRIPTIVE_COLUMNS = (
    "settlement_line_id",
    "settlement_date",
    "reference_raw",
    "reference_clean",
    *_TEXT_COLUMNS,
)

# Lines that match on all of these columns are duplicates, regardless of source file.
LINE_DEDUP_KEY = (*SETTLEMENT_FIELDS, "occurrence")

# Maximum number of consecutive file rows that a single task handles when numbering identical lines.
_ROWS_PER_SLICE = 10_000


def clean_settlements(raw_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each raw line into a typed row, with `passthrough_cols` appended.

    Amounts are stripped to digits, '.' and '-', which removes currency symbols and thousands separators. The
    stripped strings are kept alongside the parsed values for auditing.
    """
    reference = col("reference_id")
    id_parts = [col("settlement_date"), trim(reference), trim("transaction_id")]
    normalized = raw_lines.select(
        hash_key("source_file", "source_row_number", *map(key_text, id_parts)).alias(
            "settlement_line_id"
        ),
        parse_date(col("settlement_date")).alias("settlement_date"),
        reference.alias("reference_raw"),
        empty_to_null(regexp_replace(upper(reference), r"^ *#|\s", "")).alias(
            "reference_clean"
        ),
        *(trim_to_null(col_name).alias(col_name) for col_name in _TEXT_COLUMNS),
        *(
            empty_to_null(regexp_replace(raw_col, "[^0-9.-]+", "")).alias(
                f"{amount_col}_text"
            )
            for amount_col, raw_col in _AMOUNT_COLUMN_MAPPING.items()
        ),
        *LINEAGE_COLUMNS,
        *passthrough_cols,
    )
    typed = normalized.withColumns(
        {
            amount_col: col(f"{amount_col}_text").try_cast(MONEY_TYPE)
            for amount_col in _AMOUNT_COLUMN_MAPPING
        }
    )
    is_refund = col("transaction_type").rlike("(?i)refund") | (
        least("gross_amount", "net_amount") < 0
    )
    return typed.select(
        *_DESCRIPTIVE_COLUMNS,
        *(f"{amount_col}_text" for amount_col in _AMOUNT_COLUMN_MAPPING),
        *_AMOUNT_COLUMN_MAPPING,
        is_refund.eqNullSafe(True).alias("is_refund"),
        *LINEAGE_COLUMNS,
        *passthrough_cols,
    )


def with_referenced_order(
    lines: DataFrame, orders: DataFrame, reference_col: str
) -> DataFrame:
    """Left join the order whose id exactly matches `reference_col` as a string, so '007' does not match order 7.

    Lines without a valid id get a salted join key to avoid skewing them into one partition.
    """
    parsed_id = col(reference_col).try_cast("bigint")
    keyed_lines = lines.withColumn(
        "named_id", when(parsed_id.cast("string") == col(reference_col), parsed_id)
    )
    join_key = coalesce("named_id", xxhash64(*LINEAGE_COLUMNS))
    return keyed_lines.join(
        orders, (join_key == col("order_id")) & col("named_id").isNotNull(), "left"
    ).drop("named_id")


def match_settlements(
    clean_lines: DataFrame, orders: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build the settlement fact table: every cleaned line with its matched order, if any, and amount discrepancies.

    An order with a null delivery fee has no reliable total, so the discrepancies on its lines are null.
    """
    known_total = when(col("delivery_fee").isNotNull(), app_total())
    order_totals = orders.select("order_id", known_total.alias("app_total_amount"))
    is_matched = col("order_id").isNotNull()
    unmatched_reason = when(col("reference_clean").isNull(), "NO_REFERENCE").otherwise(
        "NO_ORDER_MATCH"
    )
    expected_amount = when(~col("is_refund"), col("app_total_amount"))
    return with_referenced_order(clean_lines, order_totals, "reference_clean").select(
        *_DESCRIPTIVE_COLUMNS,
        *_AMOUNT_COLUMN_MAPPING,
        "is_refund",
        "order_id",
        when(is_matched, "MATCHED").otherwise(unmatched_reason).alias("match_status"),
        when(is_matched, "HIGH").otherwise("NONE").alias("match_confidence"),
        "app_total_amount",
        *(
            (expected_amount - col(f"{prefix}_amount"))
            .try_cast(MONEY_TYPE)
            .alias(f"{prefix}_discrepancy_amount")
            for prefix in ("gross", "net")
        ),
        *LINEAGE_COLUMNS,
        *passthrough_cols,
    )


def deduplicate_settlement_lines(raw_lines: DataFrame) -> DataFrame:
    """Deduplicate lines across files, keeping the lineage of the first file that contained each line.

    File names are unreliable, so lines are identified by content. Identical lines within one file are separate
    payments, distinguished by `occurrence`. A re-sent file produces the same occurrences and adds no rows.
    """
    slice_id = floor(col("source_row_number") / _ROWS_PER_SLICE)
    numbered = with_sequence_metrics(
        raw_lines,
        [*SETTLEMENT_FIELDS, *FILE_KEY_COLUMNS],
        "source_row_number",
        slice_by=slice_id,
    )
    return (
        numbered.withColumn("occurrence", (col("preceding") + 1).cast("int"))
        .groupBy(*LINE_DEDUP_KEY)
        .agg(F.min(struct(*ARRIVAL_ORDER_COLUMNS)).alias("first_copy"))
        .select(
            *LINE_DEDUP_KEY,
            *(
                col("first_copy")[col_name].alias(col_name)
                for col_name in LINEAGE_COLUMNS
            ),
        )
    )


def _filter_matched_charges(settlements: DataFrame) -> DataFrame:
    return settlements.filter(col("order_id").isNotNull() & ~col("is_refund"))


def compute_settlement_metrics(
    settlements: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the match rate, net settled revenue and refund amount over both matched and unmatched lines."""
    is_refund = col("is_refund")
    return settlements.groupBy(*by).agg(
        count("*").alias("line_count"),
        count("order_id").alias("matched_lines"),
        safe_divide(count("order_id"), count("*")).alias("settlement_match_rate"),
        sum_money("net_amount", where=~is_refund).alias("net_settled_revenue"),
        F.abs(sum_money("net_amount", where=is_refund)).alias("refund_amount"),
    )


def find_price_discrepancies(
    settlements: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders where the amount the processor collected differs from the app total by more than `tolerance`.

    Charges are summed per order and compared gross, so split payments and processor fees are not flagged.
    """
    charges_by_order = (
        _filter_matched_charges(settlements)
        .groupBy("order_id", "app_total_amount")
        .agg(
            count("*").alias("charge_lines"),
            sum_money("gross_amount").alias("settled_gross"),
            sum_money("processor_fee").alias("processor_fees"),
            sum_money("net_amount").alias("settled_net"),
        )
    )
    discrepancy = (col("app_total_amount") - col("settled_gross")).cast(
        MONEY_TOTAL_TYPE
    )
    return charges_by_order.filter(F.abs(discrepancy) > lit(tolerance)).withColumns(
        {
            "gross_discrepancy": discrepancy,
            "direction": when(discrepancy > 0, "UNDERPAID").otherwise("OVERPAID"),
        }
    )


def find_uncharged_orders(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return orders that have no matched charge."""
    return orders.join(
        _filter_matched_charges(settlements).select("order_id").distinct(),
        "order_id",
        "anti",
    )


def compute_receivables_aging(
    orders: DataFrame, settlements: DataFrame, as_of: date, due_days: int = 14
) -> DataFrame:
    """Aggregate delivered orders with no matched charge by delivery week. Orders past `due_days` count as overdue."""
    is_overdue = datediff(lit(as_of), "delivered_at") > due_days
    return (
        find_uncharged_orders(
            orders.filter(col("delivered_at").isNotNull()), settlements
        )
        .groupBy(week_start("delivered_at").alias("week_start_date"))
        .agg(
            count("*").alias("unsettled_orders"),
            sum_money(app_total()).alias("unsettled_amount"),
            count_if(is_overdue).alias("overdue_orders"),
            sum_money(app_total(), where=is_overdue).alias("overdue_amount"),
        )
    )


def propose_order_matches(
    settlements: DataFrame, orders: DataFrame, max_days: int = 7
) -> DataFrame:
    """For each unmatched payment, find unpaid orders of the same amount created in the preceding `max_days` days.

    An order is proposed only if it is the sole candidate. Candidates are pre-aggregated by amount and date,
    so a common price does not cause a many-to-many join between orders and payments.
    """
    unpaid_orders = find_uncharged_orders(orders, settlements)
    daily_counts = unpaid_orders.groupBy(
        app_total().alias("gross_amount"), to_date("created_at").alias("created_on")
    ).agg(count("*").alias("orders"), F.min("order_id").alias("candidate"))
    candidates = (
        daily_counts.withColumn(
            "settlement_date",
            explode(sequence("created_on", date_add("created_on", max_days))),
        )
        .groupBy("gross_amount", "settlement_date")
        .agg(F.sum("orders").alias("orders"), F.min("candidate").alias("candidate"))
    )
    unmatched_payments = settlements.filter(
        col("order_id").isNull() & ~col("is_refund")
    )
    return join_lookup(
        unmatched_payments, candidates, ["gross_amount", "settlement_date"]
    ).select(
        *LINEAGE_COLUMNS,
        "settlement_date",
        "gross_amount",
        "match_status",
        null_to_zero("orders").alias("candidate_orders"),
        when(col("orders") == 1, col("candidate")).alias("proposed_order_id"),
    )


def compute_control_totals(raw_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute line counts and amounts per source file, by match status and for re-sent lines.

    Identical lines within a file are counted first, then cleaned and matched as a single row. The re-sent count
    is that count capped at the highest count in any earlier file, which is exactly what
    `deduplicate_settlement_lines` drops. This way the raw lines are read only once.
    """
    first_row_number = F.min("source_row_number").alias("source_row_number")
    line_counts = raw_lines.groupBy(*SETTLEMENT_FIELDS, *FILE_KEY_COLUMNS).agg(
        count("*").alias("lines"), first_row_number
    )
    arrival_spec = Window.partitionBy(*SETTLEMENT_FIELDS).orderBy(
        *ARRIVAL_ORDER_COLUMNS
    )
    max_prior_count = null_to_zero(
        F.max("lines").over(arrival_spec.rowsBetween(Window.unboundedPreceding, -1))
    )
    clean_lines = clean_settlements(
        line_counts.withColumn("resent", least("lines", max_prior_count)),
        "lines",
        "resent",
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    net_total = col("net_amount") * col("lines")
    status = col("match_status")
    return (
        match_settlements(clean_lines, orders, "lines", "resent")
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.sum("lines").alias("line_count"),
            count_lines_if(status == "MATCHED").alias("matched_lines"),
            count_lines_if(status == "NO_REFERENCE").alias("no_reference_lines"),
            count_lines_if(status == "NO_ORDER_MATCH").alias("no_order_lines"),
            count_lines_if(col("net_amount").isNull()).alias("unreadable_net_lines"),
            sum_money(net_total).alias("total_net"),
            sum_money(net_total, where=status == "MATCHED").alias("matched_net"),
            sum_money(net_total, where=status != "MATCHED").alias("unmatched_net"),
            F.sum("resent").alias("resent_lines"),
            sum_money(col("net_amount") * col("resent")).alias("resent_net"),
        )
    )
