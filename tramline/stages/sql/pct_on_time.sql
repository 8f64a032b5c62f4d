-- uses: route_hours
SELECT route_id, service_date, service_hour, pct_on_time FROM route_hours
