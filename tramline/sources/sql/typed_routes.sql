SELECT feed_id, route_id, agency_id, route_short_name, route_long_name,
       if(regexp_full_match(route_type, '\s*[+-]?\d+\s*'), try_cast(route_type AS INT), NULL) AS route_type,
       ingestion_date, line_no
FROM feed_routes
