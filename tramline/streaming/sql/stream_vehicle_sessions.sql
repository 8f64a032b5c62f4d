-- uses: parsed_messages
WITH marked AS (
    SELECT *, event_second - lag(event_second) OVER (PARTITION BY vehicle_id ORDER BY event_time) > 1800 AS opens
    FROM parsed_messages
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS spell FROM marked
)
SELECT vehicle_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS messages,
       avg(delay_seconds) AS avg_delay_seconds, max(delay_seconds) AS max_delay_seconds
FROM numbered
GROUP BY vehicle_id, spell
