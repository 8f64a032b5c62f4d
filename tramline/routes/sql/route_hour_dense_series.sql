-- uses: observations
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ingested)), max(ingested), INTERVAL 1 HOUR)) AS hour_start
    FROM observations
), grid AS (
    SELECT route_id, hour_start, count(event_time) AS reports, avg(delay_seconds) AS delay
    FROM (SELECT * FROM hours, (SELECT DISTINCT route_id FROM observations WHERE route_id IS NOT NULL))
    LEFT JOIN observations USING (route_id, hour_start)
    GROUP BY 1, 2
)
SELECT route_id, hour_start, reports AS observations, delay AS avg_delay_seconds,
       last_value(delay IGNORE NULLS) OVER w AS last_known_delay,
       date_diff('hour', max(if(delay IS NOT NULL, hour_start, NULL)) OVER w, hour_start)::INT AS hours_since_known
FROM grid
WINDOW w AS (PARTITION BY route_id ORDER BY hour_start)
