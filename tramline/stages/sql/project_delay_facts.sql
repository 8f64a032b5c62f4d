-- uses: facts
SELECT * EXCLUDE (ingested), TIMESTAMP '2025-01-01 07:00:00' AS ingestion_ts FROM facts
