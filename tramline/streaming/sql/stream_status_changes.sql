-- uses: parsed_messages
WITH counted AS (
    SELECT * FROM parsed_messages
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY vehicle_id, event_time)
)
SELECT vehicle_id, event_time, lag(event_time) OVER w AS previous_time, route_id,
       lag(delay_status) OVER w AS from_status, delay_status AS to_status, delay_seconds
FROM counted
WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
QUALIFY from_status != to_status
