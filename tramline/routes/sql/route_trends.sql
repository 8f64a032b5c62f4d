-- uses: observations
WITH paired AS (
    SELECT d.*, d.service_date - o.service_date AS back, delay_seconds, if(delay_seconds <= 60, 1, 0) AS on_time
    FROM (SELECT DISTINCT route_id, service_date FROM observations) d
    JOIN observations o ON o.route_id = d.route_id AND d.service_date - o.service_date BETWEEN 0 AND 13
)
SELECT route_id, service_date,
       count(*) FILTER (back = 0) AS observations,
       avg(delay_seconds) FILTER (back = 0) AS avg_delay_seconds,
       avg(on_time) FILTER (back = 0) AS pct_on_time,
       avg(delay_seconds) FILTER (back = 1) AS avg_delay_prev_day,
       avg(delay_seconds) FILTER (back < 7) AS avg_delay_7d,
       avg(on_time) FILTER (back < 7) AS pct_on_time_7d,
       avg(delay_seconds) FILTER (back >= 7) AS avg_delay_prior_7d,
       avg(on_time) FILTER (back >= 7) AS pct_on_time_prior_7d
FROM paired
GROUP BY 1, 2
