-- Raw telemetry with its time keys and map cell. All timestamps are in UTC.
SELECT * EXCLUDE (ingest_time),
       make_timestamp(epoch_us(ingest_time)) AS ingested,
       CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN timestamp END AS event_second,
       make_timestamp(event_second * 1000000) AS event_time,
       event_time::DATE AS service_date,
       hour(event_time)::INT AS service_hour,
       date_trunc('hour', event_time) AS hour_start,
       coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0), false) AS valid_position,
       CASE WHEN valid_position THEN floor(lat * 200)::INT END AS cell_y,
       CASE WHEN valid_position THEN floor(lon * 200)::INT END AS cell_x
FROM raw_telemetry
