-- uses: observations
WITH points AS (
    SELECT * FROM observations
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND event_time IS NOT NULL
      AND delay_seconds IS NOT NULL AND speed_kmh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_time ORDER BY delay_seconds DESC, speed_kmh DESC, route_id DESC
    ) = 1
), spans AS (
    SELECT *, lead(event_second) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS next_second FROM points
), held AS (
    SELECT route_id, delay_seconds, speed_kmh, unnest(range(event_second, next_second)) AS held_second
    FROM spans
    WHERE next_second - event_second <= 300
)
SELECT route_id, date_trunc('hour', make_timestamp(held_second * 1000000)) AS hour_start,
       count(*) AS vehicle_seconds, avg(delay_seconds) AS avg_delay_seconds, avg(speed_kmh) AS avg_speed_kmh,
       avg((delay_seconds <= 60)::INT) AS pct_time_on_time
FROM held
GROUP BY 1, 2
