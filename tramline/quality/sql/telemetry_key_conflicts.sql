-- uses: observations
SELECT vehicle_id, timestamp, count(*) AS copies,
       count(DISTINCT (route_id, lat, lon, speed_kmh, delay_seconds, occupancy)) AS variants,
       if(variants = 1, 'RESENT', 'CONFLICT') AS kind,
       min(ingested) AS first_ingest_time, max(ingested) AS last_ingest_time
FROM observations
WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
HAVING copies > 1
