-- uses: observations
WITH active AS (
    SELECT route_id, make_timestamp(active_second * 1000000) AS moment, count(DISTINCT vehicle_id) AS vehicles
    FROM (
        SELECT route_id, vehicle_id, event_second + unnest(range(300)) AS active_second
        FROM observations
        WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND event_time IS NOT NULL
    )
    GROUP BY 1, 2
)
SELECT route_id, moment::DATE AS service_date, max(vehicles) AS peak_vehicles,
       arg_min(moment, (-vehicles, moment)) AS peak_time, sum(vehicles)::BIGINT AS vehicle_seconds
FROM active
GROUP BY 1, 2
