-- uses: observations, parsed_messages
SELECT route_id,
       strftime(event_time, '%Y-%m-%d') AS service_date,
       strftime(event_time, '%H') AS service_hour,
       count(*) AS total_observations,
       avg(delay_seconds) AS avg_delay_seconds,
       avg(speed_kmh) AS avg_speed_kmh,
       avg(occupancy) AS avg_occupancy,
       count(*) FILTER (delay_seconds <= 60) / count(*) AS pct_on_time,
       count(*) FILTER (delay_seconds > 300) / count(*) AS pct_severe_delay
FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM parsed_messages)
GROUP BY 1, 2, 3
