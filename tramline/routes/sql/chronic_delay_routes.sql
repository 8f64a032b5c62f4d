-- uses: observations
WITH rated AS (
    SELECT route_id, service_date, count(*) FILTER (delay_seconds <= 60) * 2 < count(*) AS bad
    FROM observations
    WHERE route_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 10
), streaks AS (
    SELECT route_id, count(*) AS length
    FROM (
        SELECT route_id, service_date - (row_number() OVER (PARTITION BY route_id ORDER BY service_date))::INT AS streak
        FROM rated
        WHERE bad
    )
    GROUP BY route_id, streak
), routes AS (
    SELECT route_id, count(*) AS rated_days, count(*) FILTER (bad) AS bad_days, bad_days / rated_days AS bad_share
    FROM rated
    GROUP BY 1
)
SELECT *, (SELECT coalesce(max(length), 0) FROM streaks s WHERE s.route_id = r.route_id) AS longest_bad_streak,
       rated_days >= 5 AND bad_share >= 0.5 AS is_chronic,
       (dense_rank() OVER (ORDER BY bad_share DESC))::INT AS delay_rank
FROM routes r
