-- uses: observations
WITH hours AS (
    SELECT route_id, service_date, service_hour, avg(delay_seconds) AS delay
    FROM observations
    WHERE route_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT h.route_id, h.service_date, h.service_hour, h.delay AS avg_delay_seconds,
       count(b.delay) AS baseline_days, avg(b.delay) AS baseline_mean, stddev_samp(b.delay) AS baseline_stddev,
       if(baseline_days >= 5 AND min(b.delay) < max(b.delay),
          (h.delay - baseline_mean) / nullif(baseline_stddev, 0), NULL) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM hours h
LEFT JOIN hours b
       ON b.route_id = h.route_id AND b.service_hour = h.service_hour
      AND h.service_date - b.service_date BETWEEN 1 AND 14
GROUP BY 1, 2, 3, 4
