-- uses: scheduled_route_days
SELECT * FROM scheduled_route_days
