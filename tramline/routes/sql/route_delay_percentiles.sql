WITH routes AS (
    SELECT route_id, count(*) AS n, list_sort(list(delay_seconds)) AS delays, stddev_samp(delay_seconds) AS stddev_delay
    FROM raw_telemetry
    WHERE delay_seconds IS NOT NULL
    GROUP BY 1
)
SELECT route_id, n AS observations, delays[1] AS min_delay,
       delays[(50 * n + 99) // 100] AS p50_delay, delays[(90 * n + 99) // 100] AS p90_delay,
       delays[(95 * n + 99) // 100] AS p95_delay, delays[(99 * n + 99) // 100] AS p99_delay,
       delays[n] AS max_delay, stddev_delay
FROM routes
