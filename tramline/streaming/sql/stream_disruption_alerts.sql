-- uses: parsed_messages
WITH windowed AS (
    SELECT *, make_timestamp((floor(event_second / 300)::BIGINT - unnest([0, 1, 2])) * 300000000) AS window_start
    FROM parsed_messages
    WHERE route_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT route_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS observations, count(*) FILTER (delay_seconds > 300) AS severe_observations,
       severe_observations / observations AS pct_severe_delay, max(delay_seconds) AS max_delay_seconds
FROM windowed
GROUP BY 1, 2
HAVING observations >= 5 AND pct_severe_delay >= 0.5
