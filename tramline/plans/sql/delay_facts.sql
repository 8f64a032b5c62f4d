-- uses: facts
-- Without ingestion_ts, which is the time of the run.
SELECT * EXCLUDE (ingested) FROM facts
