-- uses: order_stage_times, vendor_versions
SELECT (row_number() OVER (ORDER BY avg_wait_minutes DESC, vendor_id))::INTEGER AS wait_rank,
       vendor_id, vendor_name, measured_orders, avg_wait_minutes
FROM (SELECT vendor_id, count(*) AS measured_orders, avg(wait_until_ready_minutes) AS avg_wait_minutes
      FROM order_stage_times
      WHERE vendor_id IS NOT NULL AND wait_until_ready_minutes IS NOT NULL
      GROUP BY vendor_id)
LEFT JOIN (FROM vendor_versions WHERE is_current) USING (vendor_id)
QUALIFY wait_rank <= 10
