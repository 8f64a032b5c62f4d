SELECT route_id, threshold_seconds,
       count(*) FILTER (delay_seconds <= threshold_seconds AND (lower IS NULL OR delay_seconds > lower)) AS in_band,
       count(*) FILTER (delay_seconds <= threshold_seconds) AS within_threshold,
       within_threshold / count(*) AS pct_on_time
FROM raw_telemetry,
     (VALUES (NULL, 0), (0, 60), (60, 120), (120, 180), (180, 300), (300, 600)) bands(lower, threshold_seconds)
GROUP BY 1, 2
