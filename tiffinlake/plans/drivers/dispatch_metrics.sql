-- uses: driver_assignment_facts
SELECT driver_id, count(*) AS assigned, count(accepted_ts) AS accepted, accepted / assigned AS acceptance_rate,
       count(accepted_ts) FILTER (first_move_ts IS NULL) AS ghosted, ghosted / nullif(accepted, 0) AS ghosting_rate,
       avg(epoch_us(accepted_ts) - epoch_us(assigned_ts)) / 1e6 AS avg_seconds_to_accept
FROM driver_assignment_facts
GROUP BY driver_id
