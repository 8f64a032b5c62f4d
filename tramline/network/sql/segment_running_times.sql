-- uses: observations, matched_runs, dated_calls, current_stops
WITH passings AS (
    SELECT r.vehicle_id, start_time, c.feed_id, c.route_id, c.stop_id, stop_sequence, c.departure_seconds,
           min(event_second) FILTER (
               pow(sin(radians(o.lat - s.lat) / 2), 2)
                   + cos(radians(o.lat)) * cos(radians(s.lat)) * pow(sin(radians(o.lon - s.lon) / 2), 2)
               <= pow(sin(100 / 2 / 6371000), 2)
           ) AS passed
    FROM matched_runs r
    JOIN dated_calls c USING (feed_id, service_date, trip_id)
    LEFT JOIN current_stops s USING (feed_id, stop_id)
    LEFT JOIN (SELECT * FROM observations WHERE valid_position) o
           ON o.vehicle_id = r.vehicle_id AND event_time BETWEEN start_time AND end_time
    GROUP BY ALL
), traversals AS (
    SELECT feed_id, route_id, stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id,
           lead(departure_seconds) OVER w - departure_seconds AS scheduled, lead(passed) OVER w - passed AS taken
    FROM passings
    WINDOW w AS (PARTITION BY vehicle_id, start_time ORDER BY stop_sequence)
)
SELECT feed_id, route_id, from_stop_id, to_stop_id, count(*) AS traversals, avg(scheduled) AS avg_scheduled_seconds,
       list_sort(list(taken))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(taken))[(9 * count(*) + 9) // 10] AS p90_seconds,
       avg((taken > scheduled + 60)::INT) AS pct_overrun
FROM traversals
WHERE scheduled > 0 AND taken > 0
GROUP BY 1, 2, 3, 4
