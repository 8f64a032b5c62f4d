SELECT delay_seconds, if(delay_seconds > 300, 1, 0) AS severe_flag FROM raw_telemetry
