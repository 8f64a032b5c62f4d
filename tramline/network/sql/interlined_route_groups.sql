WITH RECURSIVE serves AS (
    SELECT vehicle_id, route_id
    FROM raw_telemetry
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 5
), reach(route_id, far) AS (
    SELECT route_id, route_id FROM serves
    UNION
    SELECT r.route_id, b.route_id
    FROM reach r JOIN serves a ON a.route_id = r.far JOIN serves b ON b.vehicle_id = a.vehicle_id
)
SELECT r.route_id, min(far) AS group_route_id, count(DISTINCT far) AS group_routes,
       count(DISTINCT vehicle_id) AS group_vehicles
FROM reach r JOIN serves s ON s.route_id = r.far
GROUP BY 1
