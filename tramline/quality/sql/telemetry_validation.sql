-- uses: observations
SELECT ingested::DATE AS ingest_date,
       count(*) AS checked,
       count(*) FILTER (vehicle_id IS NULL) AS null_vehicle_id,
       count(*) FILTER (route_id IS NULL) AS null_route_id,
       count(*) FILTER (timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (lat IS NULL) AS null_lat,
       count(*) FILTER (lon IS NULL) AS null_lon,
       count(timestamp) - count(event_time) AS bad_timestamp,
       count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL AND NOT valid_position) AS bad_position,
       count(*) FILTER (speed_kmh NOT BETWEEN 0 AND 80) AS bad_speed,
       count(*) FILTER (occupancy NOT BETWEEN 0 AND 50) AS bad_occupancy,
       count(*) FILTER (
           vehicle_id IS NULL OR route_id IS NULL OR event_time IS NULL OR NOT valid_position
           OR speed_kmh NOT BETWEEN 0 AND 80 OR occupancy NOT BETWEEN 0 AND 50
       ) AS rejected,
       checked - rejected AS accepted
FROM observations
GROUP BY 1
