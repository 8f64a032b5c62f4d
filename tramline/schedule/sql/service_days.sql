-- uses: typed_calendar
WITH newest AS (
    SELECT * FROM typed_calendar QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY feed_id)
)
SELECT DISTINCT feed_id, service_id, service_date
FROM (SELECT *, ingestion_date + unnest(range(365))::INT AS service_date FROM newest)
WHERE service_id IS NOT NULL AND service_date BETWEEN start_date AND end_date
  AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
