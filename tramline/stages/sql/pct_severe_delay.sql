-- uses: route_hours
SELECT route_id, service_date, service_hour, pct_severe_delay FROM route_hours
