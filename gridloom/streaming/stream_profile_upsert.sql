-- uses: current_factors
SELECT zone, target_year, weather_year, technology, timestep, capacity_factor, source_file, loaded_at
FROM current_factors
