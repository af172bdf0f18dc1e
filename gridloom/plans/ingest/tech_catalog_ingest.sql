-- uses: numbered_cells
WITH layout(sheet, efficiency, lifetime, investment, variable, fixed) AS (
    VALUES ('wind', NULL, 8, 15, 22, 23), ('solar', NULL, 8, 15, NULL, 23),
           ('gas_turbine', 7, 12, 27, 30, 31), ('gas_turbine_cc', 7, 12, 27, 30, 31)
), central AS (
    SELECT path, sheet, y.year, min(col_idx) AS col_idx
    FROM numbered_cells y JOIN numbered_cells e USING (path, sheet, col_idx)
    WHERE path LIKE 'catalog/%' AND y.row_idx = 1 AND y.year IS NOT NULL AND e.row_idx = 2
      AND lower(trim(e.cell)) = 'ctrl'
    GROUP BY ALL
), picked AS (
    SELECT path, sheet AS technology, central.year,
           max(number) FILTER (row_idx = l.efficiency)::FLOAT AS efficiency,
           max(number) FILTER (row_idx = l.lifetime)::FLOAT AS lifetime_years,
           max(number) FILTER (row_idx = l.investment)::FLOAT AS investment_meur_per_mw,
           max(number) FILTER (row_idx = l.variable)::FLOAT AS variable_om,
           max(number) FILTER (row_idx = l.fixed)::FLOAT AS fixed_om,
           count(*) FILTER (number IS NULL AND row_idx IN (l.efficiency, l.lifetime, l.investment, l.variable, l.fixed))
               AS unreadable
    FROM central JOIN layout l USING (sheet) JOIN numbered_cells USING (path, sheet, col_idx)
    GROUP BY path, sheet, central.year
), stated AS (
    SELECT * EXCLUDE (unreadable) FROM picked QUALIFY sum(unreadable) OVER (PARTITION BY path, technology) = 0
)
SELECT *, false AS interpolated FROM stated
UNION ALL
SELECT path, technology, 2040::SMALLINT,
       ((a.efficiency::DOUBLE + b.efficiency) / 2)::FLOAT, ((a.lifetime_years::DOUBLE + b.lifetime_years) / 2)::FLOAT,
       ((a.investment_meur_per_mw::DOUBLE + b.investment_meur_per_mw) / 2)::FLOAT,
       ((a.variable_om::DOUBLE + b.variable_om) / 2)::FLOAT, ((a.fixed_om::DOUBLE + b.fixed_om) / 2)::FLOAT, true
FROM stated a JOIN stated b USING (path, technology)
ANTI JOIN (SELECT * FROM stated WHERE year = 2040) USING (path, technology)
WHERE a.year = 2030 AND b.year = 2050
