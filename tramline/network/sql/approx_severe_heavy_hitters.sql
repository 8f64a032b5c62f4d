-- uses: observations
SELECT route_id, cell_y, cell_x, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS severe_total
FROM observations
WHERE route_id IS NOT NULL AND delay_seconds > 300 AND valid_position
GROUP BY 1, 2, 3
QUALIFY approx_count * 1000 >= severe_total
