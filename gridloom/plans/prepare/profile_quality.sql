WITH loads AS (
    SELECT 'demand' AS source, zone, 'demand' AS technology, target_year, weather_year, timestep, loaded_at,
           demand_mw::DOUBLE AS value
    FROM demand_profiles
    UNION ALL
    SELECT 'capacity_factor', zone, technology, target_year, weather_year, timestep, loaded_at, capacity_factor
    FROM capacity_factors
), hours AS (
    SELECT *, count(*) OVER (PARTITION BY source, zone, technology, target_year, weather_year) AS raw_rows
    FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY source, zone, technology, target_year, weather_year, timestep
        ORDER BY loaded_at DESC, value DESC NULLS LAST
    ) = 1
)
SELECT *, hours = 8760 AS complete, raw_rows = hours AND null_hours = 0 AND out_of_range_hours = 0 AS clean
FROM (
    SELECT source, zone, technology, target_year, weather_year, raw_rows, count(*) AS hours,
           count(*) FILTER (value IS NULL) AS null_hours,
           count(*) FILTER (value < 0 OR (value > 1 AND source <> 'demand')) AS out_of_range_hours,
           min(value) AS min_value, max(value) AS max_value, coalesce(sum(value), 0) AS total
    FROM hours GROUP BY ALL
)
