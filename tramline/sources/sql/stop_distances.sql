-- uses: current_stops
SELECT a.feed_id AS from_feed_id, a.stop_id AS from_stop_id, b.feed_id AS to_feed_id, b.stop_id AS to_stop_id,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
           AS distance_m
FROM current_stops a
JOIN current_stops b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
