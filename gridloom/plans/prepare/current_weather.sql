-- uses: current_factors
SELECT zone AS capacity_factor_zone, target_year, weather_year, timestep,
       max(capacity_factor::DOUBLE) FILTER (technology = 'onshore_wind') AS wind_cf,
       max(capacity_factor::DOUBLE) FILTER (technology = 'solar') AS solar_cf
FROM current_factors GROUP BY ALL
