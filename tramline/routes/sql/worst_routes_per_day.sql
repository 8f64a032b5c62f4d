-- uses: observations
WITH used AS (
    SELECT *, avg(delay_seconds) OVER (PARTITION BY route_id, hour_start) AS hour_delay
    FROM observations
    WHERE route_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL
)
SELECT service_date,
       (row_number() OVER (PARTITION BY service_date ORDER BY avg(delay_seconds) DESC, route_id))::INT AS place,
       route_id, count(*) AS observations, avg(delay_seconds) AS avg_delay_seconds,
       first(service_hour ORDER BY hour_delay DESC, service_hour) AS worst_hour
FROM used
GROUP BY service_date, route_id
HAVING count(*) >= 10
QUALIFY place <= 5
