-- uses: matrix_cells, listed_assets
SELECT m.folder, period, timestep, name AS asset, value AS dispatch_mw, bus, carrier, build_year
FROM matrix_cells m
LEFT JOIN (SELECT * FROM listed_assets
    QUALIFY row_number() OVER (PARTITION BY folder, file, asset ORDER BY line_no) = 1) a
    ON a.folder = m.folder AND a.asset = m.name AND a.file = replace(m.file, '_p.csv', '.csv')
WHERE m.file IN ('plants_p.csv', 'storage_units_p.csv')
