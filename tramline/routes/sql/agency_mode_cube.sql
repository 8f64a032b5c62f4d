-- uses: observations, route_directory
SELECT agency_id, route_type, service_date,
       grouping(agency_id) = 1 AS all_agencies,
       grouping(route_type) = 1 AS all_types,
       grouping(service_date) = 1 AS all_dates,
       count(*) AS total_observations,
       avg(delay_seconds) AS avg_delay_seconds,
       avg(speed_kmh) AS avg_speed_kmh,
       avg(occupancy) AS avg_occupancy,
       count(*) FILTER (delay_seconds <= 60) / count(*) AS pct_on_time,
       count(*) FILTER (delay_seconds > 300) / count(*) AS pct_severe_delay
FROM observations LEFT JOIN route_directory USING (route_id)
GROUP BY CUBE (agency_id, route_type, service_date)
HAVING count(*) > 0
