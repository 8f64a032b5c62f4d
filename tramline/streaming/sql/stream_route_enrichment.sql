-- uses: parsed_messages, route_directory
SELECT message_id, vehicle_id, route_id, event_time, delay_seconds, delay_status,
       line_no IS NOT NULL AS route_known, feed_id, agency_id, route_short_name, route_long_name, route_type
FROM parsed_messages LEFT JOIN route_directory USING (route_id)
