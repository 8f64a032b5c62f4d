-- uses: running_trips
SELECT feed_id, route_id, service_date,
       count(DISTINCT trip_id) AS scheduled_trips, count(DISTINCT service_id) AS services
FROM running_trips
GROUP BY ALL
