SELECT delay_seconds,
       if(delay_seconds > 60, if(delay_seconds > 300, 'SEVERE', 'MINOR'), 'ON_TIME') AS delay_status
FROM raw_telemetry
