-- uses: observations
WITH lags AS (SELECT *, floor(epoch(ingested))::BIGINT - event_second AS seconds FROM observations)
SELECT date_trunc('hour', ingested) AS ingest_hour_start,
       count(*) AS total_rows,
       count(*) - count(seconds) AS untimed_rows,
       list_sort(list(seconds))[(count(seconds) + 1) // 2] AS p50_lag_seconds,
       list_sort(list(seconds))[(95 * count(seconds) + 99) // 100] AS p95_lag_seconds,
       max(seconds) AS max_lag_seconds,
       count(*) FILTER (event_time < date_trunc('hour', ingested)) AS late_rows,
       count(DISTINCT service_date) FILTER (service_date < ingested::DATE) AS earlier_dates
FROM lags
GROUP BY 1
