-- uses: customer_dimension
SELECT date_trunc('month', created_at)::DATE AS signup_month, count(*) AS customers,
       count(*) - count(first_order_at) AS never_ordered, never_ordered / customers AS never_ordered_share,
       avg(delay) AS avg_hours_to_first_order, median(delay) AS median_hours_to_first_order
FROM (SELECT *, if(first_order_at < created_at, 0, epoch_us(first_order_at) - epoch_us(created_at)) / 36e8 AS delay
      FROM customer_dimension WHERE NOT is_test_user)
GROUP BY signup_month
