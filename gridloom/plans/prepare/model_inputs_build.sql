-- uses: case_regions, case_years, case_periods, current_demand, current_weather
WITH demand AS (
    SELECT scenario, weather_year, period, target_year, bus, capacity_factor_zone, timestep,
           sum(coalesce(demand_mw, 0)::DOUBLE) AS demand_mw
    FROM (SELECT DISTINCT scenario, bus, capacity_factor_zone, unnest(demand_zones) AS zone FROM case_regions)
    JOIN case_years USING (scenario) JOIN case_periods USING (scenario)
    JOIN current_demand USING (zone, target_year, weather_year)
    GROUP BY ALL
)
SELECT scenario, weather_year, period, bus, timestep, demand_mw, wind_cf, solar_cf
FROM demand LEFT JOIN current_weather USING (capacity_factor_zone, target_year, weather_year, timestep)
