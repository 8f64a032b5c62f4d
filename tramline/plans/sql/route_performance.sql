-- uses: route_hours
SELECT * FROM route_hours
