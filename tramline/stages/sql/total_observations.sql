-- uses: route_hours
SELECT route_id, service_date, service_hour, total_observations FROM route_hours
