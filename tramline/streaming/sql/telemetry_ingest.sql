-- uses: ingested_messages
-- Without the three ingest columns, which hold the time of the run.
SELECT * EXCLUDE (message_id) FROM ingested_messages
