-- uses: matched_runs
WITH placed AS (
    SELECT *, timezone('America/Vancouver', to_timestamp(epoch(start_time))) AS local,
           if(trip_id IS NULL, hour(local) * 3600 + minute(local) // 15 * 900, NULL) AS slot
    FROM matched_runs
), days AS (
    SELECT route_id, feed_id, trip_id, slot, coalesce(service_date, local::DATE) AS day, count(*) AS day_runs,
           sum(round(avg_delay_seconds * points)) / sum(points) AS delay,
           max(coalesce(departure_seconds, slot)) // 60 AS minutes, max(rival_trip_id) AS rival
    FROM placed
    GROUP BY ALL
)
SELECT route_id, feed_id, trip_id,
       arg_max(printf('%02d:%02d', minutes // 60, minutes % 60), day) AS scheduled_departure,
       max(rival) AS rival_trip_id, sum(day_runs)::BIGINT AS runs, count(*) AS observed_days,
       count(*) FILTER (delay > 60) AS late_days, late_days / observed_days AS late_share,
       avg(delay) AS avg_delay_seconds, trip_id IS NOT NULL AS is_scheduled, observed_days < 3 AS is_rare,
       observed_days >= 5 AND late_share >= 0.5 AS is_chronic
FROM days
GROUP BY route_id, feed_id, trip_id, slot
