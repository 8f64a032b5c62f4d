-- uses: observations
WITH silences AS (
    SELECT clock_minute + INTERVAL 1 MINUTE AS start_time, lead(clock_minute) OVER (ORDER BY clock_minute) AS end_time
    FROM (SELECT DISTINCT date_trunc('minute', ingested) AS clock_minute FROM observations)
    QUALIFY date_diff('minute', start_time, end_time) >= 10
), delayed AS (
    SELECT *, ingested < end_time + INTERVAL 15 MINUTE AS caught_up
    FROM silences JOIN observations ON event_time >= start_time AND event_time < end_time AND ingested >= end_time
)
SELECT start_time, end_time, count(*) AS delayed_reports, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT vehicle_id) FILTER (caught_up) AS vehicles_caught_up,
       if(vehicles_caught_up >= 3 AND 2 * vehicles_caught_up >= vehicles, 'OUTAGE', 'LATE_UPLOAD') AS kind
FROM delayed
GROUP BY 1, 2
