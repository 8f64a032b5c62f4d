-- uses: route_hours
SELECT route_id, service_date, service_hour, avg_speed_kmh FROM route_hours
