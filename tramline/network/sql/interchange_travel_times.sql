-- uses: observations
WITH RECURSIVE used AS (
    SELECT * FROM observations
    WHERE vehicle_id IS NOT NULL AND route_id IS NOT NULL AND event_time IS NOT NULL AND valid_position
), interchanges AS (
    SELECT cell_y, cell_x
    FROM (SELECT cell_y, cell_x FROM used GROUP BY cell_y, cell_x, route_id HAVING count(*) >= 5)
    GROUP BY 1, 2
    HAVING count(*) >= 2
), points AS (
    SELECT * FROM used QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY lat DESC, lon DESC) = 1
), moves AS (
    SELECT lag(cell_y) OVER w AS from_y, lag(cell_x) OVER w AS from_x, cell_y AS to_y, cell_x AS to_x,
           event_second - lag(event_second) OVER w AS gap
    FROM points
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
), costs AS (
    SELECT from_y, from_x, to_y, to_x, list_sort(list(gap))[(count(*) + 1) // 2] AS cost
    FROM moves
    WHERE gap <= 300 AND (from_y != to_y OR from_x != to_x)
    GROUP BY 1, 2, 3, 4
    HAVING count(*) >= 3
), best(cell_y, cell_x, travel_seconds, links) USING KEY (cell_y, cell_x) AS (
    SELECT cell_y, cell_x, 0::BIGINT, 0 FROM interchanges
    UNION ALL
    SELECT to_y, to_x, min(b.travel_seconds + cost), first(b.links + 1 ORDER BY b.travel_seconds + cost, b.links)
    FROM best b
    JOIN costs ON from_y = b.cell_y AND from_x = b.cell_x
    LEFT JOIN recurring.best k ON k.cell_y = to_y AND k.cell_x = to_x
    WHERE k.links IS NULL OR (b.travel_seconds + cost, b.links + 1) < (k.travel_seconds, k.links)
    GROUP BY to_y, to_x
)
SELECT * FROM best
