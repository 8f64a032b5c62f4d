SELECT file_path, ingestion_date FROM feed_files
