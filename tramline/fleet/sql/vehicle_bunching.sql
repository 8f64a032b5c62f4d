-- uses: observations
WITH points AS (
    SELECT *, date_trunc('minute', event_time) AS clock_minute
    FROM observations
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND event_time IS NOT NULL AND valid_position
    QUALIFY row_number() OVER (
        PARTITION BY route_id, vehicle_id, clock_minute ORDER BY event_time DESC, lat DESC, lon DESC
    ) = 1
), flagged AS (
    SELECT route_id, a.hour_start, bool_or(
               a.vehicle_id != b.vehicle_id
               AND 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 200
           ) AS bunched
    FROM points a JOIN points b USING (route_id, clock_minute)
    GROUP BY route_id, a.hour_start, clock_minute, a.vehicle_id
)
SELECT route_id, hour_start, count(*) AS vehicle_minutes, count(*) FILTER (bunched) AS bunched_minutes,
       bunched_minutes / vehicle_minutes AS pct_bunched
FROM flagged
GROUP BY 1, 2
