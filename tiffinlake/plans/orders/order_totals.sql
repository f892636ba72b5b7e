SELECT *, (subtotal_amount + list_sum([0, delivery_fee, small_order_surcharge, -discount_amount]))::DECIMAL(18, 4)
          AS app_total_amount
FROM app_orders
