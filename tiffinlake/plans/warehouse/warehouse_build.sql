-- uses: order_events_derived, driver_scorecard_weekly, order_profitability, pricing_signals_hourly
SELECT 'gps_clean' AS table_name, count(*) AS row_count FROM gps_clean
UNION ALL SELECT 'gps_dedup', count(*) FROM gps_dedup
UNION ALL SELECT 'settlement_clean', count(*) FROM settlement_clean
UNION ALL SELECT 'settlement_facts', count(*) FROM settlement_facts
UNION ALL SELECT 'vendor_clean', count(*) FROM vendor_clean
UNION ALL SELECT 'vendor_changes', count(*) FROM vendor_changes
UNION ALL SELECT 'vendor_dimension', count(*) FROM vendor_versions
UNION ALL SELECT 'order_facts', count(*) FROM order_facts
UNION ALL SELECT 'order_events_derived', count(*) FROM order_events_derived
UNION ALL SELECT 'order_events_audit', count(*) FROM order_events_audit
UNION ALL SELECT 'driver_availability_hourly', count(*) FROM driver_availability_hourly
UNION ALL SELECT 'driver_ghosting', count(*) FROM driver_ghosting
UNION ALL SELECT 'driver_scorecard_weekly', count(*) FROM driver_scorecard_weekly
UNION ALL SELECT 'order_fulfillment', count(*) FROM order_fulfillment
UNION ALL SELECT 'order_profitability', count(*) FROM order_profitability
UNION ALL SELECT 'pricing_signals_hourly', count(*) FROM pricing_signals_hourly
