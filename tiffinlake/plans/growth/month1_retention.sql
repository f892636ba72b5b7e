-- uses: customer_dimension
WITH members AS (
    SELECT acquisition_channel, date_trunc('month', first_order_at)::DATE AS cohort_month,
           EXISTS (FROM app_orders WHERE customer_id = customer.customer_id
                   AND date_diff('month', first_order_at::DATE, app_orders.created_at::DATE) = 1) AS came_back
    FROM customer_dimension AS customer
    WHERE NOT is_test_user AND first_order_at IS NOT NULL
)
SELECT acquisition_channel, cohort_month, count(*) AS cohort_customers,
       count(*) FILTER (came_back) AS retained_customers, avg(came_back::INTEGER) AS retention_rate,
       last_day(cohort_month + INTERVAL 1 MONTH) < DATE '2025-03-10' AS is_complete
FROM members
GROUP BY acquisition_channel, cohort_month
