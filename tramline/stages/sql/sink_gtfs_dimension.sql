-- uses: typed_stops
SELECT * EXCLUDE (line_no) FROM typed_stops
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY feed_id)
