-- uses: runs, dated_calls
WITH departures AS (
    SELECT feed_id, service_date, trip_id, route_id, arg_min(departure_seconds, stop_sequence) AS departure_seconds,
           epoch(arg_min(departs_at, stop_sequence))::BIGINT AS leaves
    FROM dated_calls
    GROUP BY ALL
)
SELECT runs.*, epoch(start_time)::BIGINT - first_delay AS due, feed_id, service_date, trip_id, departure_seconds,
       if(count(*) OVER tied > 1, arg_max(trip_id, (feed_id, trip_id)) OVER tied, NULL) AS rival_trip_id
FROM runs
LEFT JOIN departures ON departures.route_id = runs.route_id AND abs(epoch(start_time) - first_delay - leaves) <= 300
WINDOW tied AS (PARTITION BY vehicle_id, start_time, leaves)
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, start_time ORDER BY abs(due - leaves), leaves, feed_id, trip_id, service_date
) = 1
