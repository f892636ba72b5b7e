-- uses: settlement_facts
SELECT order_id, app_total_amount, count(*) AS charge_lines,
       coalesce(sum(gross_amount), 0)::DECIMAL(28, 4) AS settled_gross,
       coalesce(sum(processor_fee), 0)::DECIMAL(28, 4) AS processor_fees,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS settled_net,
       (app_total_amount - settled_gross)::DECIMAL(28, 4) AS gross_discrepancy,
       if(gross_discrepancy > 0, 'UNDERPAID', 'OVERPAID') AS direction
FROM settlement_facts
WHERE match_status = 'MATCHED' AND NOT is_refund
GROUP BY order_id, app_total_amount
HAVING abs(gross_discrepancy) > 0.01
