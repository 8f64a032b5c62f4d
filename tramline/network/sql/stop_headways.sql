-- uses: observations_at_stops
WITH arrivals AS (
    SELECT *
    FROM (SELECT DISTINCT route_id, feed_id, stop_id, vehicle_id, event_second FROM observations_at_stops)
    WHERE route_id IS NOT NULL AND vehicle_id IS NOT NULL AND event_second IS NOT NULL
    QUALIFY count(*) OVER (
        PARTITION BY route_id, feed_id, stop_id, vehicle_id ORDER BY event_second RANGE 600 PRECEDING
    ) = 1
), gaps AS (
    SELECT *, event_second - lag(event_second) OVER w AS gap
    FROM arrivals
    WINDOW w AS (PARTITION BY route_id, feed_id, stop_id ORDER BY event_second)
)
SELECT route_id, feed_id, stop_id, count(*) AS headways, avg(gap) AS avg_headway_seconds,
       max(gap) AS max_headway_seconds, sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds
FROM gaps
WHERE gap <= 3600
GROUP BY 1, 2, 3
