-- uses: payloads
SELECT message_id, received, value, text, body,
       body ->> '$.vehicle_id' AS vehicle_id,
       body ->> '$.route_id' AS route_id,
       if(json_type(body, '$.timestamp') LIKE '%INT', try_cast(body ->> '$.timestamp' AS BIGINT), NULL) AS timestamp,
       if(json_type(body, '$.lat') != 'VARCHAR', try_cast(body ->> '$.lat' AS DOUBLE), NULL) AS lat,
       if(json_type(body, '$.lon') != 'VARCHAR', try_cast(body ->> '$.lon' AS DOUBLE), NULL) AS lon,
       if(json_type(body, '$.speed_kmh') LIKE '%INT', try_cast(body ->> '$.speed_kmh' AS INT), NULL) AS speed_kmh,
       if(json_type(body, '$.delay_seconds') LIKE '%INT', try_cast(body ->> '$.delay_seconds' AS INT), NULL)
           AS delay_seconds,
       if(json_type(body, '$.occupancy') LIKE '%INT', try_cast(body ->> '$.occupancy' AS INT), NULL) AS occupancy,
       CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN timestamp END AS event_second,
       make_timestamp(event_second * 1000000) AS event_time,
       CASE WHEN delay_seconds IS NULL OR delay_seconds <= 60 THEN 'ON_TIME'
            WHEN delay_seconds <= 300 THEN 'MINOR'
            ELSE 'SEVERE' END AS delay_status
FROM payloads
