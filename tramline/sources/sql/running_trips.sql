-- uses: typed_calendar
WITH dates AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM feed_trips
), trips AS (
    SELECT * FROM dates JOIN feed_trips ON ingestion_date <= service_date
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY feed_id, service_date)
), calendar AS (
    SELECT * FROM dates JOIN typed_calendar ON ingestion_date <= service_date
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY feed_id, service_date)
)
SELECT feed_id, service_date, trip_id, route_id, service_id, direction_id, line_no
FROM trips JOIN calendar USING (feed_id, service_date, service_id)
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND service_date BETWEEN start_date AND end_date
  AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
