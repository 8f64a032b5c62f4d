-- uses: observations
WITH used AS (
    SELECT * FROM observations
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL
), peers AS (
    SELECT own.*, avg(other.delay_seconds) AS peer_delay
    FROM (SELECT DISTINCT route_id, hour_start, vehicle_id FROM used) own
    JOIN used other USING (route_id, hour_start)
    WHERE other.vehicle_id != own.vehicle_id
    GROUP BY ALL
)
SELECT vehicle_id, count(*) AS compared_observations, count(DISTINCT service_date) AS compared_days,
       avg(delay_seconds) AS avg_delay_seconds, avg(peer_delay) AS avg_peer_delay_seconds,
       avg((delay_seconds > peer_delay + 60)::INT) AS pct_behind_peers
FROM used JOIN peers USING (route_id, hour_start, vehicle_id)
GROUP BY 1
