SELECT route_id, count(*) AS observations,
       nullif(corr(delay_seconds, speed_kmh), 'NaN') AS corr_delay_speed,
       nullif(corr(delay_seconds, occupancy), 'NaN') AS corr_delay_occupancy,
       nullif(corr(speed_kmh, occupancy), 'NaN') AS corr_speed_occupancy
FROM raw_telemetry
WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL AND speed_kmh BETWEEN 0 AND 80 AND occupancy BETWEEN 0 AND 50
GROUP BY 1
