SELECT * FROM capacity_factors
QUALIFY row_number() OVER (
    PARTITION BY zone, target_year, weather_year, technology, timestep
    ORDER BY loaded_at DESC, capacity_factor DESC NULLS LAST, source_file DESC
) = 1
