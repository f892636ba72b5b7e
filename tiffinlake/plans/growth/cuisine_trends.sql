-- uses: vendor_versions
WITH monthly AS (
    SELECT lower(cuisine_type) AS cuisine_type, count(*) FILTER (month(created_at) = 12) AS orders_month_1,
           count(*) FILTER (month(created_at) = 1) AS orders_month_2,
           count(*) FILTER (month(created_at) = 2) AS orders_month_3
    FROM app_orders LEFT JOIN (FROM vendor_versions WHERE is_current) USING (vendor_id)
    WHERE created_at::DATE BETWEEN DATE '2024-12-01' AND DATE '2025-02-28'
    GROUP BY ALL
)
SELECT *, (orders_month_3 - orders_month_1) / 2 AS slope, slope < 0 AS is_trending_down FROM monthly
