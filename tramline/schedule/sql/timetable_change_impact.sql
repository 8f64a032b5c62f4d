-- uses: observations
WITH counts AS (
    SELECT feed_id, ingestion_date, route_id, count(DISTINCT trip_id) AS trips,
           dense_rank() OVER (PARTITION BY feed_id ORDER BY ingestion_date) AS place
    FROM feed_trips
    GROUP BY 1, 2, 3
), changes AS (
    SELECT feed_id, route_id, n.ingestion_date AS change_date, o.trips AS trips_before, n.trips AS trips_after
    FROM counts o JOIN counts n USING (feed_id, route_id)
    WHERE n.place = o.place + 1 AND o.trips != n.trips AND o.trips > 0 AND n.trips > 0
), around AS (
    SELECT c.*, service_date < change_date AS earlier, delay_seconds, if(delay_seconds <= 60, 1, 0) AS on_time
    FROM changes c
    LEFT JOIN observations o ON o.route_id = c.route_id AND service_date BETWEEN change_date - 7 AND change_date + 6
)
SELECT feed_id, route_id, change_date, trips_before, trips_after,
       count(*) FILTER (earlier) AS observations_before, count(*) FILTER (NOT earlier) AS observations_after,
       avg(delay_seconds) FILTER (earlier) AS avg_delay_before,
       avg(delay_seconds) FILTER (NOT earlier) AS avg_delay_after,
       avg(on_time) FILTER (earlier) AS pct_on_time_before, avg(on_time) FILTER (NOT earlier) AS pct_on_time_after
FROM around
GROUP BY ALL
