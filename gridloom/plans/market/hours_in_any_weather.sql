-- uses: run_series, current_demand, current_weather
-- Demand and factors of each run, bus and period under every stored weather year.
WITH demand AS (
    SELECT run_id, bus, period, target_year, weather_year, capacity_factor_zone, timestep,
           greatest(sum(coalesce(demand_mw, 0)::DOUBLE), 0) AS demand_mw
    FROM (SELECT DISTINCT run_id, bus, period, target_year, capacity_factor_zone, unnest(demand_zones) AS zone
        FROM run_series)
    JOIN current_demand USING (zone, target_year)
    GROUP BY ALL
)
SELECT run_id, bus, period, weather_year, timestep, demand_mw,
       least(greatest(coalesce(wind_cf, 0), 0), 1) AS wind_cf, least(greatest(coalesce(solar_cf, 0), 0), 1) AS solar_cf
FROM demand LEFT JOIN current_weather USING (capacity_factor_zone, target_year, weather_year, timestep)
