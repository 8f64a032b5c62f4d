WITH keys AS (
    SELECT feed_id, ingestion_date, 'routes' AS table_name, route_id AS id FROM feed_routes
    UNION ALL SELECT feed_id, ingestion_date, 'stops', stop_id FROM feed_stops
    UNION ALL SELECT feed_id, ingestion_date, 'trips', trip_id FROM feed_trips
    UNION ALL SELECT feed_id, ingestion_date, 'calendar', service_id FROM feed_calendar
)
SELECT feed_id, ingestion_date, table_name, if(id IS NULL, 'NULL_KEY', 'DUPLICATE_KEY') AS rule,
       id AS offending_id, count(*) AS records
FROM keys
GROUP BY feed_id, ingestion_date, table_name, id
HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT feed_id, ingestion_date, 'trips', 'UNKNOWN_ROUTE', route_id, count(*)
FROM feed_trips ANTI JOIN feed_routes USING (feed_id, ingestion_date, route_id)
GROUP BY ALL
UNION ALL
SELECT feed_id, ingestion_date, 'trips', 'UNKNOWN_SERVICE', service_id, count(*)
FROM feed_trips ANTI JOIN feed_calendar USING (feed_id, ingestion_date, service_id)
GROUP BY ALL
UNION ALL
SELECT feed_id, ingestion_date, 'routes', 'NO_TRIPS', route_id, count(*)
FROM feed_routes ANTI JOIN feed_trips USING (feed_id, ingestion_date, route_id)
WHERE route_id IS NOT NULL
GROUP BY ALL
