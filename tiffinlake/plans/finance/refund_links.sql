-- uses: settlement_facts
WITH charges AS (
    FROM settlement_facts WHERE NOT is_refund AND reference_clean IS NOT NULL
), evidence AS (
    SELECT *, if(match_status = 'MATCHED', [reference_clean], NULL) AS own,
           (SELECT list(DISTINCT reference_clean) FROM charges
            WHERE charges.transaction_id = refund.transaction_id) AS by_transaction,
           (SELECT list(DISTINCT reference_clean) FROM charges
            WHERE charges.currency = refund.currency AND abs(charges.gross_amount) = abs(refund.gross_amount)
              AND refund.settlement_date - charges.settlement_date BETWEEN 0 AND 30) AS by_amount
    FROM settlement_facts AS refund
    WHERE is_refund
), linked AS (
    SELECT source_file, source_row_number, ingested_at, -abs(net_amount) AS refund_net_amount,
           CASE WHEN found IS NULL THEN 'NONE' WHEN len(found) > 1 THEN 'AMBIGUOUS'
                WHEN own IS NOT NULL THEN 'OWN_REFERENCE' WHEN by_transaction IS NOT NULL THEN 'TRANSACTION_ID'
                ELSE 'AMOUNT' END AS link_method,
           if(len(found) = 1, found[1], NULL) AS original_reference
    FROM (SELECT *, coalesce(own, by_transaction, by_amount) AS found FROM evidence)
)
SELECT linked.*, order_id FROM linked LEFT JOIN app_orders ON original_reference = order_id::VARCHAR
