-- uses: typed_routes
SELECT *
FROM typed_routes
WHERE route_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY ingestion_date DESC, feed_id DESC, line_no DESC) = 1
