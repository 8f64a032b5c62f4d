-- uses: observations
SELECT vehicle_id, route_id, event_time, service_date, service_hour, delay_seconds,
       CASE WHEN delay_seconds IS NULL OR delay_seconds < 0 THEN 'EARLY'
            WHEN delay_seconds < 60 THEN 'ON_TIME'
            WHEN delay_seconds < 300 THEN 'MINOR'
            ELSE 'SEVERE' END AS delay_status,
       coalesce(delay_seconds >= 60, false)::INT AS is_delayed,
       speed_kmh, occupancy, ingested
FROM observations
