-- uses: matrix_cells, bundle_fields
WITH links AS (
    SELECT folder, line_no, max(field) FILTER (name = 'name') AS link,
           max(field) FILTER (name = 'bus0') AS bus0, max(field) FILTER (name = 'bus1') AS bus1
    FROM bundle_fields WHERE file = 'links.csv' GROUP BY folder, line_no
    QUALIFY row_number() OVER (PARTITION BY folder, link ORDER BY line_no) = 1
)
SELECT m.folder, period, timestep, name AS link, bus0, bus1, value AS flow_bus0_to_bus1_mw
FROM matrix_cells m LEFT JOIN links l ON l.folder = m.folder AND l.link = m.name
WHERE file = 'links_p0.csv'
