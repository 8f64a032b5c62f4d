-- uses: observations, current_stops
WITH distances AS (
    SELECT p.lat, p.lon, feed_id, stop_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(s.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS metres
    FROM (SELECT DISTINCT lat, lon FROM observations WHERE valid_position) p
    JOIN current_stops s ON s.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001
), nearest AS (
    SELECT * FROM distances
    WHERE metres <= 100
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY metres, feed_id, stop_id) = 1
)
SELECT * FROM observations JOIN nearest USING (lat, lon)
