-- uses: observations
SELECT route_id,
       strftime(local_time, '%Y-%m-%d') AS service_date,
       strftime(local_time, '%H') AS service_hour,
       count(*) AS total_observations,
       avg(delay_seconds) AS avg_delay_seconds,
       avg(speed_kmh) AS avg_speed_kmh,
       avg(occupancy) AS avg_occupancy,
       count(*) FILTER (delay_seconds <= 60) / count(*) AS pct_on_time,
       count(*) FILTER (delay_seconds > 300) / count(*) AS pct_severe_delay,
       min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM (SELECT *, timezone('America/Vancouver', to_timestamp(event_second)) AS local_time FROM observations)
GROUP BY 1, 2, 3
