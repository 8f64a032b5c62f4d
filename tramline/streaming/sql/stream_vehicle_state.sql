-- uses: parsed_messages
SELECT vehicle_id, message_id, event_time, route_id, lat, lon, speed_kmh, delay_seconds, occupancy, delay_status,
       count(*) OVER vehicle AS messages, max(received) OVER vehicle AS last_heard
FROM parsed_messages
WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
WINDOW vehicle AS (PARTITION BY vehicle_id)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, message_id DESC) = 1
