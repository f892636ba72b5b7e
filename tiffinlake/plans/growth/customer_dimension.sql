SELECT customer_id, created_at,
       (SELECT min(created_at) FROM app_orders WHERE customer_id = app_customers.customer_id) AS first_order_at,
       nullif(lower(trim(acquisition_channel, ' ')), '') AS acquisition_channel, acquisition_campaign,
       is_test_user IS TRUE AS is_test_user
FROM app_customers
