"""Parse lines from landed files into raw rows. Invalid lines are flagged in `load_status` and never fail the load.

The input has one row per line: source_file, line_number, ingested_at and line_text. The output retains
`line_text` so that rows that are not LOADED can be quarantined verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    schema_of_variant,
    to_date,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from tiffinlake.functions.csv_text import split_fields, unquote
from tiffinlake.functions.json_text import parse_json_object
from tiffinlake.functions.text import (
    empty_to_null,
    with_pushdown_barrier,
    parse_integer,
    parse_timestamp,
)
from tiffinlake.operators.pings import parse_readings
from tiffinlake.sources.schemas import (
    FILE_KEY_COLUMNS,
    LINEAGE_COLUMNS,
    SETTLEMENT_FIELDS,
)

LOADED = "LOADED"
MALFORMED = "MALFORMED"

# Schema of a ping log line. `driver_id` is read as a variant so that its JSON type can be validated before casting.
PING_LOG_SCHEMA = "struct<driver_id: variant, ping_ts: string, latitude: string, longitude: string, battery_level: string>"
SHEET_FIELDS = (
    "vendor_id",
    "vendor_name",
    "cuisine_type",
    "commission_rate",
    "neighborhood",
    "updated_at",
)


def _load_status(
    is_malformed: Column, required_col: str, missing_status: str
) -> Column:
    return (
        when(is_malformed, MALFORMED)
        .when(col(required_col).isNull(), missing_status)
        .otherwise(LOADED)
    )


def parse_ping_logs(lines: DataFrame) -> DataFrame:
    """Parse each non-blank JSON line into a typed ping with status LOADED, NO_TIMESTAMP or MALFORMED."""
    parsed = (
        lines.filter(trim("line_text") != "")
        .withColumnRenamed("line_number", "source_row_number")
        .withColumn(
            "entry",
            with_pushdown_barrier(
                parse_json_object(col("line_text")).try_cast(PING_LOG_SCHEMA)
            ),
        )
        .select(
            *LINEAGE_COLUMNS,
            "line_text",
            col("entry").isNull().alias("is_malformed"),
            "entry.*",
        )
    )
    # Check the variant type first: once cast to string, the number 7.0 would be accepted as the integer 7.
    id_text = when(
        schema_of_variant("driver_id").isin("BIGINT", "STRING"),
        col("driver_id").cast("string"),
    )
    typed_columns = {
        "driver_id": parse_integer(id_text),
        "ping_ts": parse_timestamp(col("ping_ts")),
        **parse_readings(),
    }
    return parsed.withColumns(typed_columns).select(
        *LINEAGE_COLUMNS,
        _load_status(col("is_malformed"), "ping_ts", "NO_TIMESTAMP").alias(
            "load_status"
        ),
        *typed_columns,
        to_date("ping_ts").alias("event_date"),
        "line_text",
    )


def parse_csv_files(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-empty data line into string `columns`, using the header of its source file.

    Header matching is case-insensitive and treats spaces as underscores. Columns missing from a file are null.
    A line is MALFORMED if it has an unclosed quote, its field count differs from the header's, or the header
    cannot be parsed. Joining each line to its file's header handles all column layouts in a single pass.
    """
    header = regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "")
    header_names = transform(
        split_fields(header), lambda name: translate(lower(unquote(name)), " ", "_")
    )
    column_positions = [
        nullif(array_position("names", column), lit(0)).cast("int")
        for column in columns
    ]
    non_empty_lines = lines.filter(col("line_text") != "")
    file_layouts = (
        non_empty_lines.filter(col("line_number") == 1)
        .withColumn("names", header_names)
        .select(
            *FILE_KEY_COLUMNS,
            array_size("names").alias("width"),
            array(*column_positions).alias("places"),
        )
    )
    records = (
        non_empty_lines.filter(col("line_number") != 1)
        .join(file_layouts, list(FILE_KEY_COLUMNS), "left")
        .withColumn("fields", with_pushdown_barrier(split_fields(col("line_text"))))
        .withColumn("source_row_number", col("line_number") - 1)
    )
    is_well_formed = array_size("fields") == col("width")
    field_exprs = {
        column: when(is_well_formed, try_element_at("fields", col("places")[index]))
        for index, column in enumerate(columns)
    }
    return records.withColumns(field_exprs).select(
        *LINEAGE_COLUMNS,
        when(is_well_formed, LOADED).otherwise(MALFORMED).alias("load_status"),
        *(empty_to_null(unquote(col(column))).alias(column) for column in columns),
        "line_text",
    )


def parse_settlement_files(lines: DataFrame) -> DataFrame:
    """Parse each data line into a raw settlement line, keeping the payment processor's values as strings."""
    return parse_csv_files(lines, SETTLEMENT_FIELDS)


def parse_sheet_exports(lines: DataFrame) -> DataFrame:
    """Parse vendor sheet rows with status LOADED, NO_VENDOR_ID or MALFORMED. Manually entered values stay strings."""
    parsed = parse_csv_files(lines, SHEET_FIELDS).withColumns(
        {
            "vendor_id": parse_integer(col("vendor_id")),
            "updated_at": parse_timestamp(col("updated_at")),
        }
    )
    return parsed.withColumn(
        "load_status",
        _load_status(col("load_status") == MALFORMED, "vendor_id", "NO_VENDOR_ID"),
    )
