-- uses: route_hours, typed_routes
SELECT h.* REPLACE (h.service_date::DATE AS service_date, h.service_hour::INT AS service_hour),
       ingestion_date AS snapshot_date, agency_id, route_short_name, route_long_name, route_type
FROM route_hours h
LEFT JOIN typed_routes r ON r.route_id = h.route_id AND r.ingestion_date <= h.service_date::DATE
QUALIFY row_number() OVER (
    PARTITION BY h.route_id, h.service_date, h.service_hour ORDER BY ingestion_date DESC, feed_id DESC, line_no DESC
) = 1
