-- uses: typed_stops
SELECT * EXCLUDE (line_no) FROM typed_stops
