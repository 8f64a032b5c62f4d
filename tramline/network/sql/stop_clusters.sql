-- uses: current_stops, stop_distances
WITH RECURSIVE reach(feed_id, stop_id, far_feed_id, far_stop_id) AS (
    SELECT feed_id, stop_id, feed_id, stop_id FROM current_stops
    UNION
    SELECT feed_id, stop_id, to_feed_id, to_stop_id
    FROM reach JOIN stop_distances ON from_feed_id = far_feed_id AND from_stop_id = far_stop_id AND distance_m <= 100
)
SELECT feed_id, stop_id, min(far_feed_id) AS station_feed_id,
       first(far_stop_id ORDER BY far_feed_id, far_stop_id) AS station_stop_id, count(*) AS station_size
FROM reach
GROUP BY 1, 2
