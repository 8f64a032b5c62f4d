-- uses: route_hours
SELECT route_id, service_date, service_hour FROM route_hours
