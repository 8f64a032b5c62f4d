-- uses: running_trips
WITH trips AS (
    SELECT * FROM running_trips
    QUALIFY row_number() OVER (PARTITION BY feed_id, service_date, trip_id ORDER BY line_no DESC) = 1
), days AS (
    SELECT feed_id, service_date, max(ingestion_date) AS ingestion_date
    FROM (SELECT DISTINCT feed_id, service_date FROM trips)
    JOIN (SELECT DISTINCT feed_id, ingestion_date FROM feed_stop_times) USING (feed_id)
    WHERE ingestion_date <= service_date
    GROUP BY ALL
), zones AS (
    SELECT * FROM feed_time_zones
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC')
), day_starts AS (
    SELECT days.*, epoch(timezone(coalesce(time_zone, 'America/Vancouver'), service_date + TIME '12:00'))::BIGINT
                   - 43200 AS day_start
    FROM days LEFT JOIN zones USING (feed_id)
), calls AS (
    SELECT feed_id, ingestion_date, trip_id, stop_id, try_cast(stop_sequence AS INT) AS number,
           try_cast(departure_time[:-7] AS INT) * 3600 + try_cast(departure_time[-5:-4] AS INT) * 60
               + try_cast(departure_time[-2:] AS INT) AS departure_seconds
    FROM feed_stop_times
    WHERE stop_id IS NOT NULL AND regexp_full_match(stop_sequence, '[0-9]{1,9}')
      AND regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
    QUALIFY row_number() OVER (PARTITION BY feed_id, ingestion_date, trip_id, number ORDER BY line_no DESC) = 1
)
SELECT feed_id, service_date, trip_id, number AS stop_sequence, route_id,
       CASE direction_id WHEN '0' THEN 0 WHEN '1' THEN 1 END AS direction_id, stop_id, departure_seconds,
       make_timestamp((day_start + departure_seconds) * 1000000) AS departs_at
FROM trips JOIN day_starts USING (feed_id, service_date) JOIN calls USING (feed_id, ingestion_date, trip_id)
