SELECT feed_id, service_id,
       CASE COLUMNS('day$') WHEN '1' THEN true WHEN '0' THEN false END,
       if(regexp_full_match(start_date, '\d{8}'), try_strptime(start_date, '%Y%m%d')::DATE, NULL) AS start_date,
       if(regexp_full_match(end_date, '\d{8}'), try_strptime(end_date, '%Y%m%d')::DATE, NULL) AS end_date,
       ingestion_date
FROM feed_calendar
