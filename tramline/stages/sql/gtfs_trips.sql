SELECT feed_id, trip_id, route_id, service_id,
       if(regexp_full_match(direction_id, '\s*[+-]?\d+\s*'), try_cast(direction_id AS INT), NULL) AS direction_id,
       ingestion_date
FROM feed_trips
