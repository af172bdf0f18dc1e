-- uses: listed_assets
SELECT * EXCLUDE (file, line_no) FROM listed_assets
