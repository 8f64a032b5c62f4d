-- uses: observations
WITH points AS (
    SELECT * FROM observations
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL AND valid_position
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY delay_seconds DESC, lat DESC, lon DESC) = 1
), gains AS (
    SELECT *, delay_seconds::BIGINT - lag(delay_seconds) OVER w AS gain
    FROM points
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
    QUALIFY event_second - lag(event_second) OVER w <= 300
)
SELECT cell_y, cell_x, count(*) AS legs, count(DISTINCT vehicle_id) AS vehicles,
       sum(greatest(gain, 0))::BIGINT AS seconds_lost, sum(gain)::BIGINT AS net_gain_seconds,
       avg(gain) AS avg_gain_seconds
FROM gains
GROUP BY 1, 2
