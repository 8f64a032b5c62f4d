-- uses: current_stops, observations_at_stops
SELECT feed_id, stop_id, stop_name, count(metres) AS observations, avg(delay_seconds) AS avg_delay_seconds,
       count(*) FILTER (delay_seconds <= 60) / nullif(count(metres), 0) AS pct_on_time,
       count(*) FILTER (delay_seconds > 300) / nullif(count(metres), 0) AS pct_severe_delay
FROM current_stops LEFT JOIN observations_at_stops USING (feed_id, stop_id)
GROUP BY 1, 2, 3
