-- uses: observations
WITH points AS (
    SELECT * FROM observations
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND valid_position
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY lat DESC, lon DESC) = 1
), pairs AS (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, event_second - lag(event_second) OVER w AS gap
    FROM points
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
), measured AS (
    SELECT *, 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS metres,
           metres / gap * 3.6 > 150 AS jump
    FROM pairs
    WHERE gap <= 300
)
SELECT vehicle_id, service_date, count(*) FILTER (NOT jump) AS legs, count(*) FILTER (jump) AS jumps,
       sum(if(jump, 0, metres)) AS distance_m, sum(if(jump, 0, gap))::BIGINT AS elapsed_seconds
FROM measured
GROUP BY 1, 2
