-- uses: observations, parsed_messages, message_verdicts, route_directory
WITH states AS (
    SELECT route_id, event_time, delay_seconds
    FROM parsed_messages JOIN message_verdicts USING (message_id)
    WHERE verdict = 'OK' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, message_id DESC) = 1
), aged AS (
    SELECT *, date_diff('second', event_time, max(event_time) OVER (PARTITION BY route_id)) <= 900 AS is_current
    FROM states
), board AS (
    SELECT route_id, max(event_time) AS last_event_time,
           count(*) FILTER (is_current) AS vehicles,
           count(*) FILTER (NOT is_current) AS silent_vehicles,
           count(*) FILTER (is_current AND delay_seconds BETWEEN 61 AND 300) AS minor_vehicles,
           count(*) FILTER (is_current AND delay_seconds > 300) AS severe_vehicles,
           avg(delay_seconds) FILTER (is_current) AS avg_delay_seconds
    FROM aged
    GROUP BY route_id
), baseline AS (
    SELECT route_id, service_hour, list_sort(list(delay_seconds))[(9 * count(*) + 9) // 10] AS p90
    FROM observations
    WHERE delay_seconds IS NOT NULL
    GROUP BY 1, 2
)
SELECT board.*, line_no IS NOT NULL AS route_known, feed_id, route_short_name, p90 AS baseline_p90_delay,
       coalesce(avg_delay_seconds > p90, false) AS is_unusual
FROM board
LEFT JOIN route_directory USING (route_id)
LEFT JOIN baseline ON baseline.route_id = board.route_id AND service_hour = hour(last_event_time)
