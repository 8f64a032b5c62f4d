-- uses: observations, scheduled_route_days
WITH scheduled AS (
    SELECT route_id, service_date, sum(scheduled_trips)::BIGINT AS trips FROM scheduled_route_days GROUP BY ALL
), observed AS (
    SELECT route_id, service_date, count(*) AS reports, count(DISTINCT vehicle_id) AS seen
    FROM observations
    WHERE route_id IS NOT NULL
      AND service_date BETWEEN (SELECT min(ingestion_date) FROM feed_trips)
                           AND (SELECT max(ingestion_date) FROM feed_trips)
    GROUP BY ALL
)
SELECT route_id, service_date, coalesce(trips, 0) AS scheduled_trips, coalesce(reports, 0) AS observations,
       coalesce(seen, 0) AS vehicles,
       CASE WHEN reports IS NULL THEN 'NOT_OBSERVED' WHEN trips IS NULL THEN 'NOT_SCHEDULED' ELSE 'BOTH' END AS status
FROM scheduled FULL JOIN observed USING (route_id, service_date)
