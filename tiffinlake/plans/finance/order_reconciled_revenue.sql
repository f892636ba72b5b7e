-- uses: refund_links, settlement_load_once
WITH collected AS (
    SELECT order_id, sum(net_amount) AS collected_amount
    FROM settlement_facts SEMI JOIN settlement_load_once USING (source_file, source_row_number, ingested_at)
    WHERE NOT is_refund
    GROUP BY order_id
), refunded AS (
    SELECT order_id, -sum(refund_net_amount) AS refunded_amount
    FROM refund_links SEMI JOIN settlement_load_once USING (source_file, source_row_number, ingested_at)
    GROUP BY order_id
), recovered AS (
    SELECT order_id, sum(recovered_amount) AS recovered_amount
    FROM (SELECT DISTINCT * FROM refund_clawbacks)
    GROUP BY order_id
), paid AS (
    SELECT order_id, sum(list_sum([driver_payout_amount, driver_surge_bonus_amount])) AS driver_cost
    FROM (SELECT DISTINCT * FROM driver_payouts)
    GROUP BY order_id
), flows AS (
    SELECT order_id, vendor_id,
           coalesce(COLUMNS(['collected_amount', 'refunded_amount', 'recovered_amount', 'driver_cost']), 0)
               ::DECIMAL(28, 4)
    FROM app_orders NATURAL LEFT JOIN collected NATURAL LEFT JOIN refunded
    NATURAL LEFT JOIN recovered NATURAL LEFT JOIN paid
)
SELECT *, (collected_amount - refunded_amount + recovered_amount - driver_cost)::DECIMAL(28, 4) AS reconciled_revenue
FROM flows
