-- uses: delivered_factors
SELECT target_year, weather_year, zone, technology, timestep, capacity_factor, source_file FROM delivered_factors
