-- uses: observations
SELECT ingested AS ingest_time,
       strftime(ingested, '%Y-%m-%d') AS ingest_date,
       strftime(ingested, '%H') AS ingest_hour
FROM observations
