-- uses: observations
-- The true counts, of which the query returns estimates.
SELECT date_trunc('week', service_date)::DATE AS week_start, route_id,
       count(*) AS observations, count(DISTINCT vehicle_id) AS approx_vehicles
FROM observations
WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY week_start, ROLLUP (route_id)
