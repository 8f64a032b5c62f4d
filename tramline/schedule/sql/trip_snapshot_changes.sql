WITH steps AS (
    SELECT feed_id, ingestion_date AS newer,
           lag(ingestion_date) OVER (PARTITION BY feed_id ORDER BY ingestion_date) AS older
    FROM (SELECT DISTINCT feed_id, ingestion_date FROM feed_trips)
    QUALIFY older IS NOT NULL
), listed AS (
    SELECT * FROM feed_trips
    WHERE trip_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY feed_id, ingestion_date, trip_id)
)
SELECT feed_id, newer AS ingestion_date, trip_id, older AS previous_date,
       CASE WHEN o.line_no IS NULL THEN 'ADDED' WHEN n.line_no IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
       o.route_id AS old_route_id, n.route_id AS new_route_id,
       o.service_id AS old_service_id, n.service_id AS new_service_id,
       o.direction_id AS old_direction_id, n.direction_id AS new_direction_id
FROM (SELECT * FROM steps JOIN listed USING (feed_id) WHERE ingestion_date = older) o
FULL JOIN (SELECT * FROM steps JOIN listed USING (feed_id) WHERE ingestion_date = newer) n
    USING (feed_id, older, newer, trip_id)
WHERE o.line_no IS NULL OR n.line_no IS NULL OR o.route_id IS DISTINCT FROM n.route_id
   OR o.service_id IS DISTINCT FROM n.service_id OR o.direction_id IS DISTINCT FROM n.direction_id
