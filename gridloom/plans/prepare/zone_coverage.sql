-- uses: case_regions, case_years, case_periods
WITH needs AS (
    SELECT scenario, unnest(demand_zones) AS zone, 'demand' AS series FROM case_regions
    UNION
    SELECT scenario, capacity_factor_zone, unnest(['onshore_wind', 'solar']) FROM case_regions
    WHERE capacity_factor_zone IS NOT NULL
), present AS (
    SELECT zone, 'demand' AS series, target_year, weather_year FROM demand_profiles
    UNION
    SELECT zone, technology, target_year, weather_year FROM capacity_factors WHERE technology <> 'demand'
)
SELECT scenario, weather_year, period, zone, series, target_year
FROM needs JOIN case_years USING (scenario) JOIN case_periods USING (scenario)
ANTI JOIN present USING (zone, series, target_year, weather_year)
