-- uses: observations, parsed_messages
WITH live AS (
    SELECT route_id, date_trunc('hour', event_time) AS hour_start, hour(event_time) AS service_hour,
           count(*) AS live_rows, avg(delay_seconds) AS avg_delay_seconds
    FROM parsed_messages
    WHERE route_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL
    GROUP BY ALL
), baseline AS (
    SELECT route_id, service_hour, count(*) AS n, list_sort(list(delay_seconds))[(9 * n + 9) // 10] AS p90
    FROM observations
    WHERE delay_seconds IS NOT NULL
    GROUP BY 1, 2
)
SELECT route_id, hour_start, live_rows AS observations, avg_delay_seconds,
       coalesce(n, 0) AS baseline_observations, p90 AS baseline_p90_delay,
       coalesce(avg_delay_seconds > p90, false) AS is_unusual
FROM live LEFT JOIN baseline USING (route_id, service_hour)
