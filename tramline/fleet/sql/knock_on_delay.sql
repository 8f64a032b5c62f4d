-- uses: runs
WITH turns AS (
    SELECT route_id, first_delay, lag(last_delay) OVER w AS arrival_delay,
           date_diff('second', lag(end_time) OVER w, start_time) AS layover
    FROM runs
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY start_time)
)
SELECT route_id, count(*) AS turnarounds, avg(layover) AS avg_layover_seconds,
       count(*) FILTER (arrival_delay > 60) AS arrived_late,
       count(*) FILTER (arrival_delay > 60 AND first_delay > 60) AS stayed_late,
       stayed_late / nullif(arrived_late, 0) AS carry_over_share
FROM turns
WHERE layover <= 1800
GROUP BY 1
