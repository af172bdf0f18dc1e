-- uses: current_demand, current_weather
WITH hours AS (
    SELECT zone, target_year, weather_year, timestep, demand_mw::DOUBLE AS demand_mw, wind_cf, solar_cf,
           wind_cf < 0.125 AND solar_cf < 0.125 AS calm
    FROM current_demand
    JOIN (SELECT *, capacity_factor_zone AS zone FROM current_weather) USING (zone, target_year, weather_year, timestep)
    WHERE demand_mw + wind_cf + solar_cf IS NOT NULL
), chains AS (
    SELECT zone, target_year, weather_year, chain, count(*) AS length
    FROM (
        SELECT *, timestep - to_hours(row_number()
            OVER (PARTITION BY zone, target_year, weather_year ORDER BY timestep))
            AS chain
        FROM hours WHERE calm
    ) GROUP BY ALL
), years AS (
    SELECT zone, target_year, weather_year, count(*) AS hours, max(demand_mw) AS peak_demand_mw,
           avg(wind_cf) AS mean_wind_cf, avg(solar_cf) AS mean_solar_cf, sum(if(calm, demand_mw, 0)) AS calm_demand_mwh,
           coalesce(max(longest), 0) AS longest_calm_hours
    FROM hours
    LEFT JOIN (SELECT zone, target_year, weather_year, max(length) AS longest FROM chains GROUP BY ALL)
        USING (zone, target_year, weather_year)
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY zone, target_year ORDER BY longest_calm_hours DESC, peak_demand_mw DESC, weather_year
)::INT AS stress_rank
FROM years
