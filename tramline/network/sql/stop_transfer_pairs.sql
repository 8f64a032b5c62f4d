-- uses: stop_distances
SELECT * FROM stop_distances WHERE distance_m <= 400 AND (from_feed_id, from_stop_id) != (to_feed_id, to_stop_id)
