-- uses: ingested_messages
SELECT * EXCLUDE (message_id),
       TIMESTAMP '2025-01-01 07:00:00' AS ingest_time, '2025-01-01' AS ingest_date, '07' AS ingest_hour
FROM ingested_messages
