-- uses: observations
WITH points AS (
    SELECT * FROM observations
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND speed_kmh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_time ORDER BY speed_kmh DESC, delay_seconds DESC NULLS LAST
    ) = 1
), marked AS (
    SELECT *, event_second - lag(event_second) OVER w > 300 OR lag(speed_kmh) OVER w != 0 AS opens
    FROM points
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS spell FROM marked
)
SELECT vehicle_id, min(event_time) AS start_time, max(event_time) AS end_time,
       max(event_second) - min(event_second) AS duration_seconds, count(*) AS points,
       last(delay_seconds ORDER BY event_time)::BIGINT - first(delay_seconds ORDER BY event_time)
           AS delay_gained_seconds
FROM numbered
WHERE speed_kmh = 0
GROUP BY vehicle_id, spell
HAVING duration_seconds >= 180
