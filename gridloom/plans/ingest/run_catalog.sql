-- uses: csv_bundle_files
WITH complete AS (
    SELECT folder, nullif(split_part(folder, '/', 2), '') AS case_name, len(string_split(folder, '/')) AS depth,
           bool_or(file = 'links_p0.csv') AS has_flows
    FROM csv_bundle_files WHERE len(string_split(folder, '/')) <= 3 GROUP BY folder
), taken AS (
    SELECT * FROM complete
    QUALIFY depth = if(depth = 1, max(depth) OVER (), max(depth) OVER (PARTITION BY case_name))
), texts AS (
    SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS text
    FROM (SELECT DISTINCT * FROM file_lines WHERE path LIKE '%/model_metadata.json') GROUP BY path
), described AS (
    SELECT taken.*, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS document
    FROM taken LEFT JOIN texts ON path = folder || '/model_metadata.json'
)
SELECT folder, coalesce(document ->> 'active_model', case_name) AS scenario,
       coalesce(try_cast(document ->> 'weather_year' AS SMALLINT),
                try_cast(regexp_extract(folder, '/weather_(\d+)$', 1) AS SMALLINT)) AS weather_year,
       document IS NOT NULL AS has_metadata,
       make_timestamp(epoch_us(try_cast(document ->> 'run_at' AS TIMESTAMPTZ))) AS run_at,
       coalesce(len(json_keys(document, '$.model_regions')), 0)::INT AS regions,
       coalesce(list_sum(json_extract_string(document, '$.interconnectors[*].capacity_mw')::DOUBLE[]), 0) AS link_mw,
       has_flows
FROM described
