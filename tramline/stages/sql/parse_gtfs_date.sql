SELECT text, if(regexp_full_match(text, '\d{8}'), try_strptime(text, '%Y%m%d')::DATE, NULL) AS parsed
FROM (SELECT unnest([start_date, end_date]) AS text FROM feed_calendar)
