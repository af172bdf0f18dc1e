-- uses: numbered_cells
WITH labels AS (
    SELECT * FROM numbered_cells
    WHERE row_idx = 7 AND regexp_full_match(path, 'demand/[^/]+/\d{4}_[^/]*\.xlsx')
), sheets AS (
    SELECT path, sheet FROM labels GROUP BY ALL
    HAVING count(DISTINCT cell) FILTER (cell IN ('Date', 'Month', 'Day', 'Hour')) = 4
       AND count(DISTINCT year) = count(*) - 4
), calendar AS (
    SELECT path, sheet, c.row_idx, max(c.whole) FILTER (l.cell = 'Month') AS month,
           max(c.whole) FILTER (l.cell = 'Day') AS day, max(c.whole) FILTER (l.cell = 'Hour') AS hour
    FROM sheets JOIN labels l USING (path, sheet) JOIN numbered_cells c USING (path, sheet, col_idx)
    WHERE c.row_idx > 7 GROUP BY ALL
), cells AS (
    SELECT r.path, r.row_idx, r.sheet AS zone, left(split_part(r.path, '/', -1), 4)::SMALLINT AS target_year,
           y.year AS weather_year, try_cast(v.number AS FLOAT) AS demand_mw,
           try_strptime(y.year || '-' || (r.month + 1) || '-' || r.day, '%Y-%m-%d') + to_hours(r.hour) AS timestep
    FROM calendar r
    JOIN labels y ON y.path = r.path AND y.sheet = r.sheet AND y.year IS NOT NULL
    LEFT JOIN numbered_cells v
        ON v.path = r.path AND v.sheet = r.sheet AND v.row_idx = r.row_idx AND v.col_idx = y.col_idx
)
SELECT * FROM cells WHERE timestep IS NOT NULL
