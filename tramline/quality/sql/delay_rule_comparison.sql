-- uses: facts
WITH labelled AS (
    SELECT route_id,
           if(delay_seconds > 60, if(delay_seconds > 300, 'SEVERE', 'MINOR'), 'ON_TIME') AS live_status,
           delay_status AS fact_status,
           is_delayed,
           if(delay_seconds <= 60, 1, 0) AS on_time_flag,
           if(delay_seconds > 300, 1, 0) AS severe_flag
    FROM facts
), counted AS (SELECT *, count(*) AS n FROM labelled GROUP BY ALL)
SELECT * EXCLUDE (n), n AS observations, n / sum(n) OVER (PARTITION BY route_id) AS share_of_route FROM counted
