"""Declared schemas of the raw feeds. Columns with dirty values remain strings until a cleaning step casts them."""

# Lineage columns that the loader adds to each raw row, and the same columns as a sort key for arrival order.
LINEAGE_COLUMNS = ("source_file", "source_row_number", "ingested_at")
ARRIVAL_ORDER_COLUMNS = ("ingested_at", "source_file", "source_row_number")

# File names are reused, so a file is identified by its name and ingestion time.
FILE_KEY_COLUMNS = ("source_file", "ingested_at")

SETTLEMENT_FIELDS = (
    "settlement_date",
    "reference_id",
    "transaction_id",
    "transaction_type",
    "currency",
    "amount_gross",
    "processor_fee",
    "amount_net",
)

_LINEAGE_DDL = "source_file string, source_row_number bigint, ingested_at timestamp"

FEED_SCHEMAS = {
    "gps_pings": f"""
        driver_id bigint, ping_ts string, latitude string, longitude string, battery_level string,
        {_LINEAGE_DDL}""",
    "app_orders": """
        order_id bigint, customer_id bigint, vendor_id bigint, driver_id bigint,
        created_at timestamp, accepted_at timestamp, arrived_at_vendor_at timestamp, picked_up_at timestamp,
        delivered_at timestamp, cancelled_at timestamp, status string,
        subtotal_amount decimal(18,4), delivery_fee decimal(18,4), small_order_surcharge decimal(18,4),
        discount_amount decimal(18,4), promised_eta_minutes int, dropoff_geo_area_id bigint, order_details string""",
    "order_status_audit": """
        order_id bigint, status string, status_ts timestamp, ingested_at timestamp, source_file string""",
    "assignment_attempts": """
        order_id bigint, driver_id bigint, assigned_ts timestamp, accepted_ts timestamp, rejected_ts timestamp""",
    "settlement_lines": ", ".join(
        [*(f"{field} string" for field in SETTLEMENT_FIELDS), _LINEAGE_DDL]
    ),
    "driver_payouts": """
        order_id bigint, driver_id bigint, paid_at timestamp, driver_payout_amount decimal(18,4),
        driver_surge_bonus_amount decimal(18,4), customer_surge_fee decimal(18,4)""",
    "refund_clawbacks": "order_id bigint, recovered_at timestamp, recovered_amount decimal(18,4)",
    "vendor_sheet": f"""
        vendor_id bigint, vendor_name string, cuisine_type string, commission_rate string, neighborhood string,
        updated_at timestamp, go_live_date date, pickup_latitude decimal(9,6), pickup_longitude decimal(9,6),
        {_LINEAGE_DDL}""",
    "landing_lines": "source_file string, line_number bigint, feed string, ingested_at timestamp, line_text string",
    "app_customers": """
        customer_id bigint, created_at timestamp, acquisition_channel string, acquisition_campaign string,
        is_test_user boolean""",
    "app_drivers": "driver_id bigint, onboarding_date date, vehicle_type string, home_area string",
    "geo_areas": """
        geo_area_id bigint, neighborhood_canonical string, city string, region string,
        latitude decimal(9,6), longitude decimal(9,6), spellings array<string>""",
}
