-- uses: ingested_messages
WITH readings AS (SELECT * EXCLUDE (message_id, delay_status) FROM ingested_messages)
SELECT DISTINCT * FROM readings WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
UNION ALL
SELECT * FROM readings WHERE vehicle_id IS NULL OR event_time IS NULL
