-- uses: route_hours
SELECT route_id, service_date, service_hour, avg_occupancy FROM route_hours
