SELECT feed_id, stop_id, stop_name,
       if(regexp_full_match(stop_lat, '[\s\d.eE+-]+'), try_cast(stop_lat AS DOUBLE), NULL) AS stop_lat,
       if(regexp_full_match(stop_lon, '[\s\d.eE+-]+'), try_cast(stop_lon AS DOUBLE), NULL) AS stop_lon,
       ingestion_date, line_no
FROM feed_stops
