-- uses: observations
WITH used AS (
    SELECT *, floor(event_second / 900)::BIGINT AS slot FROM observations
), disrupted AS (
    SELECT route_id, slot, slot - row_number() OVER (PARTITION BY route_id ORDER BY slot) AS episode
    FROM used
    GROUP BY 1, 2
    HAVING count(*) >= 5 AND count(*) FILTER (delay_seconds > 300) * 2 >= count(*)
)
SELECT route_id, make_timestamp(min(slot) * 900000000) AS start_time,
       make_timestamp((max(slot) + 1) * 900000000) AS end_time,
       count(*) AS observations, count(*) FILTER (delay_seconds > 300) AS severe_observations,
       count(DISTINCT vehicle_id) FILTER (delay_seconds > 300) AS vehicles_affected,
       max(delay_seconds) AS max_delay_seconds
FROM used JOIN disrupted USING (route_id, slot)
GROUP BY route_id, episode
