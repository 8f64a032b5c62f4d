-- uses: observations
WITH RECURSIVE serves AS (
    SELECT route_id, cell_y, cell_x
    FROM observations
    WHERE route_id IS NOT NULL AND valid_position
    GROUP BY 1, 2, 3
    HAVING count(*) >= 5
), changes AS (
    SELECT DISTINCT a.route_id AS here, b.route_id AS there FROM serves a JOIN serves b USING (cell_y, cell_x)
), reach(from_route_id, to_route_id, transfers) USING KEY (from_route_id, to_route_id) AS (
    SELECT DISTINCT route_id, route_id, 0 FROM serves
    UNION ALL
    SELECT DISTINCT r.from_route_id, there, r.transfers + 1
    FROM reach r JOIN changes ON here = r.to_route_id
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reach k WHERE k.from_route_id = r.from_route_id AND k.to_route_id = there)
)
SELECT * FROM reach WHERE transfers > 0
