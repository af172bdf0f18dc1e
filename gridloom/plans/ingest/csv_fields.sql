-- Every field of every distinct raw line, as text and as a number.
SELECT path, line_no, position, field,
       CASE WHEN isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number
FROM (
    SELECT path, line_no, unnest(string_split(line, ',')) AS field,
           generate_subscripts(string_split(line, ','), 1) AS position
    FROM (SELECT DISTINCT * FROM file_lines)
)
