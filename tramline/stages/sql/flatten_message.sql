-- uses: ingested_messages
SELECT * EXCLUDE (message_id, event_time, delay_status) FROM ingested_messages
