SELECT * FROM demand_profiles
QUALIFY row_number() OVER (
    PARTITION BY zone, target_year, weather_year, timestep
    ORDER BY loaded_at DESC, demand_mw DESC NULLS LAST, source_file DESC
) = 1
