-- uses: order_totals
WITH counted AS (
    FROM order_totals ANTI JOIN (FROM app_customers WHERE is_test_user) USING (customer_id)
    WHERE customer_id IS NOT NULL AND delivered_at IS NOT NULL
), leaders AS (
    SELECT customer_id, rank() OVER (ORDER BY lifetime_value DESC) AS value_rank, lifetime_value, delivered_orders
    FROM (SELECT customer_id, coalesce(sum(app_total_amount), 0)::DECIMAL(28, 4) AS lifetime_value,
                 count(*) AS delivered_orders
          FROM counted GROUP BY customer_id)
    QUALIFY value_rank <= ceil(count(*) OVER () / 100)
), favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, dropoff_geo_area_id AS top_geo_area_id
    FROM counted
    WHERE dropoff_geo_area_id IS NOT NULL
    GROUP BY customer_id, dropoff_geo_area_id
    ORDER BY count(*) DESC, dropoff_geo_area_id
)
SELECT leaders.*, top_geo_area_id, neighborhood_canonical AS top_neighborhood
FROM leaders LEFT JOIN favourites USING (customer_id) LEFT JOIN geo_areas ON geo_area_id = top_geo_area_id
