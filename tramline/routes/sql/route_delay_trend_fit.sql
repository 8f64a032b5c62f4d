-- uses: observations
WITH daily AS (
    SELECT route_id, service_date, avg(delay_seconds) AS delay,
           service_date - min(service_date) OVER (PARTITION BY route_id) AS since_first
    FROM observations
    WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL AND abs(event_second - floor(epoch(ingested))) <= 604800
    GROUP BY 1, 2
)
SELECT route_id, count(*) AS days, min(service_date) AS first_date,
       regr_slope(delay, since_first) AS slope_per_day,
       regr_intercept(delay, since_first) AS start_delay,
       if(min(delay) < max(delay), regr_r2(delay, since_first), NULL) AS r_squared
FROM daily
GROUP BY 1
HAVING count(*) >= 3
