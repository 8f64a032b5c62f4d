-- uses: observations
SELECT vehicle_id, count(*) AS reports,
       avg(if(event_second - floor(epoch(ingested)) BETWEEN -604800 AND 60, 0, 1)) AS pct_faulty_clock,
       avg(if(valid_position, 0, 1)) AS pct_faulty_position,
       avg(if(speed_kmh BETWEEN 0 AND 80, 0, 1)) AS pct_faulty_speed,
       avg(if(occupancy BETWEEN 0 AND 50, 0, 1)) AS pct_faulty_occupancy,
       if(reports >= 20, nullif(concat_ws(',',
           if(pct_faulty_clock > 0.5, 'clock', NULL), if(pct_faulty_position > 0.5, 'position', NULL),
           if(pct_faulty_speed > 0.5, 'speed', NULL), if(pct_faulty_occupancy > 0.5, 'occupancy', NULL)
       ), ''), NULL) AS needs_service
FROM observations
WHERE vehicle_id IS NOT NULL
GROUP BY 1
