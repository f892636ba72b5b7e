-- uses: settlement_clean, order_totals
SELECT settlement_line_id, settlement_date, reference_raw, reference_clean, transaction_id, transaction_type, currency,
       gross_amount, processor_fee, net_amount, is_refund, order_id,
       if(order_id IS NULL, if(reference_clean IS NULL, 'NO_REFERENCE', 'NO_ORDER_MATCH'), 'MATCHED') AS match_status,
       if(order_id IS NULL, 'NONE', 'HIGH') AS match_confidence, total AS app_total_amount,
       if(is_refund, NULL, total - gross_amount)::DECIMAL(18, 4) AS gross_discrepancy_amount,
       if(is_refund, NULL, total - net_amount)::DECIMAL(18, 4) AS net_discrepancy_amount,
       source_file, source_row_number, ingested_at
FROM settlement_clean
LEFT JOIN (SELECT order_id, order_id::VARCHAR AS reference_clean,
                  if(delivery_fee IS NULL, NULL, app_total_amount) AS total
           FROM order_totals) USING (reference_clean)
