-- uses: csv_bundle_files, csv_fields
-- A row per data line and header column of each CSV file in a bundle.
SELECT b.folder, b.file, l.line_no, h.field AS name, nullif(v.field, '') AS field, v.number
FROM csv_bundle_files b
JOIN csv_fields h ON h.path = b.path AND h.line_no = 0
JOIN csv_fields l ON l.path = b.path AND l.line_no > 0 AND l.position = 1
LEFT JOIN csv_fields v ON v.path = b.path AND v.line_no = l.line_no AND v.position = h.position
