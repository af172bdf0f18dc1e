-- uses: model_inputs_build
SELECT scenario, weather_year, period, timestep, count(*) AS buses, sum(demand_mw) AS demand_mw,
       avg(wind_cf) AS wind_cf, avg(solar_cf) AS solar_cf
FROM model_inputs_build GROUP BY ALL
