-- Each file as a header and a list of records, with the required columns that it lacks.
WITH split AS (
    SELECT feed_id, ingestion_date, file_name,
           [
               [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
               FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') IF trim(line) != ''
           ] AS lines
    FROM feed_files
), required(file_name, names) AS (
    VALUES ('routes.txt', ['route_id', 'agency_id', 'route_short_name', 'route_long_name', 'route_type']),
           ('stops.txt', ['stop_id', 'stop_name', 'stop_lat', 'stop_lon']),
           ('trips.txt', ['trip_id', 'route_id', 'service_id', 'direction_id']),
           ('calendar.txt', ['service_id', 'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday',
                             'sunday', 'start_date', 'end_date'])
), needed AS (
    SELECT feed_id, ingestion_date, file_name, names,
           [lower(name) FOR name IN coalesce(lines[1], [])] AS header, lines[2:] AS records
    FROM (SELECT * FROM (SELECT DISTINCT feed_id, ingestion_date FROM feed_files), required)
    LEFT JOIN split USING (feed_id, ingestion_date, file_name)
), checked AS (
    SELECT *, list_sort([name FOR name IN names IF NOT list_contains(header, name)]) AS lacks FROM needed
)
SELECT *, bool_and(len(lacks) = 0) OVER (PARTITION BY feed_id, ingestion_date) AS snapshot_complete FROM checked
