SELECT * EXCLUDE (ingest_time) FROM raw_telemetry
