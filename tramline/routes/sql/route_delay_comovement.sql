-- uses: observations
WITH daily AS (
    SELECT feed_id, route_id, service_date, avg(delay_seconds) AS delay
    FROM observations JOIN (SELECT DISTINCT feed_id, route_id FROM feed_routes) USING (route_id)
    WHERE delay_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT feed_id, a.route_id AS route_a, b.route_id AS route_b, count(*) AS common_days,
       nullif(corr(a.delay, b.delay), 'NaN') AS correlation
FROM daily a JOIN daily b USING (feed_id, service_date)
WHERE a.route_id < b.route_id
GROUP BY 1, 2, 3
HAVING count(*) >= 5
