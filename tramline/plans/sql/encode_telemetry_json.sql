-- Without value, whose spelling is free: decoding it must give the source rows back.
SELECT * EXCLUDE (ingest_time) FROM raw_telemetry
