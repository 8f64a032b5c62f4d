-- uses: observations
WITH periods AS (
    SELECT *, date_trunc(grain, service_date)::DATE AS period_start
    FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH']) AS grain FROM observations WHERE event_time IS NOT NULL)
)
SELECT grain, period_start, grouping(route_id) = 1 AS all_routes, route_id,
       count(*) AS total_observations,
       avg(delay_seconds) AS avg_delay_seconds,
       avg(speed_kmh) AS avg_speed_kmh,
       avg(occupancy) AS avg_occupancy,
       count(*) FILTER (delay_seconds <= 60) / count(*) AS pct_on_time,
       count(*) FILTER (delay_seconds > 300) / count(*) AS pct_severe_delay
FROM periods
GROUP BY grain, period_start, ROLLUP (route_id)
