-- uses: route_hours
SELECT route_id, service_date, service_hour, avg_delay_seconds FROM route_hours
