-- uses: observations
SELECT route_id, service_date, count(*) AS observations, sum(occupancy)::BIGINT AS rider_observations,
       sum(occupancy * delay_seconds::BIGINT) / nullif(sum(occupancy), 0) AS rider_avg_delay_seconds,
       sum(if(delay_seconds <= 60, occupancy, 0)) / nullif(sum(occupancy), 0) AS pct_riders_on_time,
       sum(if(delay_seconds > 300, occupancy, 0)) / nullif(sum(occupancy), 0) AS pct_riders_severe,
       sum(if(occupancy >= 40, occupancy, 0)) / nullif(sum(occupancy), 0) AS pct_riders_crowded
FROM observations
WHERE route_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL AND occupancy BETWEEN 0 AND 50
GROUP BY 1, 2
