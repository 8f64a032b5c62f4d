-- uses: typed_stops
SELECT feed_id, stop_id, stop_name, stop_lat AS lat, stop_lon AS lon
FROM (
    SELECT *
    FROM typed_stops
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY feed_id)
        AND line_no = max(line_no) OVER (PARTITION BY feed_id, ingestion_date, stop_id)
)
WHERE stop_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
