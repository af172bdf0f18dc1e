-- uses: bundle_fields, csv_bundle_files, csv_fields
WITH buses AS (
    SELECT folder, field AS bus FROM csv_bundle_files JOIN csv_fields USING (path)
    WHERE file = 'marginal_price.csv' AND line_no = 0 AND field NOT IN ('period', 'timestep')
), lines AS (
    SELECT folder, file, line_no, bool_or(name = 'bus') AS has_bus,
           max(field) FILTER (name = 'name') AS asset,
           max(field) FILTER (name = 'bus') AS bus,
           max(field) FILTER (name = 'carrier') AS carrier,
           try_cast(max(number) FILTER (name = 'build_year' AND number = floor(number)) AS INT) AS build_year,
           max(number) FILTER (name = 'lifetime') AS lifetime,
           coalesce(max(number) FILTER (name = 'p_nom_opt'), max(number) FILTER (name = 'p_nom')) AS p_nom_opt_mw,
           max(number) FILTER (name = 'capital_cost') AS capital_cost,
           max(number) FILTER (name = 'unit_capex_eur_per_mw') AS unit_capex_eur_per_mw,
           max(number) FILTER (name = 'marginal_cost') AS marginal_cost,
           max(field) FILTER (name = 'battery_technology') AS battery_technology,
           max(number) FILTER (name = 'max_hours') AS max_hours
    FROM bundle_fields WHERE file IN ('plants.csv', 'storage_units.csv') GROUP BY ALL
)
SELECT * EXCLUDE (has_bus) REPLACE (
    if(has_bus, bus, coalesce((
        SELECT arg_max(b.bus, length(b.bus)) FROM buses b
        WHERE b.folder = l.folder AND starts_with(l.asset, b.bus || '_')
    ), 'electricity')) AS bus
)
FROM lines l WHERE asset IS NOT NULL
