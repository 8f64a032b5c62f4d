SELECT delay_seconds, if(delay_seconds <= 60, 1, 0) AS on_time_flag FROM raw_telemetry
