-- uses: parsed_messages
SELECT late.message_id, late.vehicle_id, late.route_id, late.event_time, late.delay_seconds,
       min(back.event_time) AS recovered_at, min(back.event_second - late.event_second) AS recovery_seconds
FROM parsed_messages late
LEFT JOIN parsed_messages back
       ON back.vehicle_id = late.vehicle_id AND back.delay_seconds <= 60
      AND back.event_second - late.event_second BETWEEN 1 AND 3600
WHERE late.vehicle_id IS NOT NULL AND late.event_time IS NOT NULL AND late.delay_seconds > 300
GROUP BY ALL
