-- uses: parsed_messages
WITH checked AS (
    SELECT message_id, value, text, body,
           concat_ws(',',
               if(json_type(body, '$.delay_seconds') != 'NULL' AND delay_seconds IS NULL, 'delay_seconds', NULL),
               if(json_type(body, '$.lat') != 'NULL' AND lat IS NULL, 'lat', NULL),
               if(json_type(body, '$.lon') != 'NULL' AND lon IS NULL, 'lon', NULL),
               if(json_type(body, '$.occupancy') != 'NULL' AND occupancy IS NULL, 'occupancy', NULL),
               if(json_type(body, '$.speed_kmh') != 'NULL' AND speed_kmh IS NULL, 'speed_kmh', NULL),
               if(json_type(body, '$.timestamp') != 'NULL' AND timestamp IS NULL, 'timestamp', NULL)) AS mistyped,
           concat_ws(',',
               if(lat IS NULL, 'lat', NULL), if(lon IS NULL, 'lon', NULL), if(route_id IS NULL, 'route_id', NULL),
               if(timestamp IS NULL, 'timestamp', NULL), if(vehicle_id IS NULL, 'vehicle_id', NULL)) AS missing
    FROM parsed_messages
)
SELECT message_id,
       CASE WHEN value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'EMPTY'
            WHEN body IS NULL THEN 'MALFORMED'
            WHEN mistyped != '' THEN 'BAD_TYPE'
            WHEN missing != '' THEN 'MISSING_REQUIRED'
            ELSE 'OK' END AS verdict,
       CASE verdict WHEN 'BAD_TYPE' THEN mistyped WHEN 'MISSING_REQUIRED' THEN missing END AS bad_fields
FROM checked
