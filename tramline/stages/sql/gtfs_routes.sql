-- uses: typed_routes
SELECT * EXCLUDE (line_no) FROM typed_routes
