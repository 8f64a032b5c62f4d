-- uses: typed_calendar
SELECT * FROM typed_calendar
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY feed_id)
