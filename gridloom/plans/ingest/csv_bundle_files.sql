-- The files of the complete bundles.
SELECT * FROM (
    SELECT DISTINCT path, regexp_extract(path, '^(.*)/', 1) AS folder, split_part(path, '/', -1) AS file
    FROM file_lines WHERE path LIKE 'output/%'
)
QUALIFY count(*) FILTER (file IN ('plants.csv', 'plants_p.csv', 'marginal_price.csv')) OVER (PARTITION BY folder) = 3
