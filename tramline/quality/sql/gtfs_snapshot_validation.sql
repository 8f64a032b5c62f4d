-- uses: csv_files
SELECT feed_id, ingestion_date, file_name,
       CASE WHEN records IS NULL THEN 'MISSING_FILE' WHEN len(lacks) > 0 THEN 'MISSING_COLUMNS' ELSE 'OK' END AS status,
       if(status = 'MISSING_COLUMNS', array_to_string(lacks, ','), NULL) AS missing_columns,
       len(records) AS record_count,
       len([record FOR record IN records IF len(record) != len(header)]) AS ragged_count,
       snapshot_complete
FROM csv_files
