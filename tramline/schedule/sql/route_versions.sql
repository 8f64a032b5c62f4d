WITH snapshots AS (
    SELECT *, row_number() OVER w AS place, lead(ingestion_date) OVER w AS next_date
    FROM (SELECT DISTINCT feed_id, ingestion_date FROM feed_routes)
    WINDOW w AS (PARTITION BY feed_id ORDER BY ingestion_date)
), listed AS (
    SELECT * FROM feed_routes JOIN snapshots USING (feed_id, ingestion_date)
    WHERE route_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY feed_id, ingestion_date, route_id)
), islands AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY feed_id, route_id, agency_id, route_short_name, route_long_name, route_type ORDER BY place
    ) AS island
    FROM listed
)
SELECT feed_id, route_id, min(ingestion_date) AS valid_from, last(next_date ORDER BY place) AS valid_to,
       valid_to IS NULL AS is_current, agency_id, route_short_name, route_long_name, route_type
FROM islands
GROUP BY feed_id, route_id, agency_id, route_short_name, route_long_name, route_type, island
