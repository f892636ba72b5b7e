-- uses: order_event_times
WITH pairs AS (
    SELECT milestone, order_id,
           [created_at, accepted_at, arrived_at_vendor_at, picked_up_at, delivered_at, cancelled_at][step] AS dumped,
           [placed, accepted, arrived_at_vendor, picked_up, delivered, cancelled][step] AS logged
    FROM unnest(['PLACED', 'ACCEPTED', 'ARRIVED_AT_VENDOR', 'PICKED_UP', 'DELIVERED', 'CANCELLED'])
         WITH ORDINALITY AS milestones(milestone, step)
    LEFT JOIN order_event_times ON true
)
SELECT milestone, count(gap) AS in_both, count(dumped) - in_both AS only_in_orders,
       count(logged) - in_both AS only_in_log, count(order_id) - count(coalesce(dumped, logged)) AS in_neither,
       count(*) FILTER (gap > 60) AS disagreeing, max(gap) AS max_gap_seconds
FROM (SELECT *, abs(epoch_us(dumped) - epoch_us(logged)) / 1e6 AS gap FROM pairs)
GROUP BY milestone
