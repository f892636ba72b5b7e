-- uses: order_items
SELECT order_id, subtotal_amount, count(item_position) AS item_count,
       if(bool_and(quantity * unit_price IS NOT NULL), sum(quantity * unit_price), NULL)::DECIMAL(28, 4) AS items_gross,
       coalesce(sum(order_items.discount_amount), 0)::DECIMAL(28, 4) AS item_discounts,
       (subtotal_amount - (items_gross - item_discounts))::DECIMAL(28, 4) AS difference,
       CASE WHEN item_count = 0 THEN 'NO_ITEMS' WHEN difference IS NULL THEN 'INCOMPLETE'
            WHEN difference = 0 THEN 'CONSISTENT' WHEN subtotal_amount = items_gross THEN 'DISCOUNT_NOT_APPLIED'
            ELSE 'MISMATCH' END AS check_result
FROM app_orders LEFT JOIN order_items USING (order_id)
GROUP BY order_id, subtotal_amount
