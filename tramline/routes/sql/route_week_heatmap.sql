-- uses: observations
SELECT route_id, service_hour, count(*) AS observations,
       avg(on_time) FILTER (isodow(service_date) = 1) AS monday,
       avg(on_time) FILTER (isodow(service_date) = 2) AS tuesday,
       avg(on_time) FILTER (isodow(service_date) = 3) AS wednesday,
       avg(on_time) FILTER (isodow(service_date) = 4) AS thursday,
       avg(on_time) FILTER (isodow(service_date) = 5) AS friday,
       avg(on_time) FILTER (isodow(service_date) = 6) AS saturday,
       avg(on_time) FILTER (isodow(service_date) = 7) AS sunday
FROM (SELECT *, if(delay_seconds <= 60, 1, 0) AS on_time FROM observations)
WHERE route_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
