-- uses: observations
WITH points AS (
    SELECT * FROM observations
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY delay_seconds DESC, route_id DESC) = 1
), marked AS (
    SELECT *, coalesce(event_second - lag(event_second) OVER w > 300 OR route_id != lag(route_id) OVER w, true) AS opens
    FROM points
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS run FROM marked
)
SELECT vehicle_id, min(event_time) AS start_time, max(event_time) AS end_time, route_id, count(*) AS points,
       arg_min(delay_seconds, event_time) AS first_delay, arg_max(delay_seconds, event_time) AS last_delay,
       max(delay_seconds) AS max_delay, avg(delay_seconds) AS avg_delay_seconds
FROM numbered
GROUP BY vehicle_id, run, route_id
