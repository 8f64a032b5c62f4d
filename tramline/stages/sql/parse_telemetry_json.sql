-- uses: ingested_messages
SELECT * FROM ingested_messages
