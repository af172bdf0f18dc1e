-- uses: delivered_factors, current_factors
WITH winners AS (
    SELECT * FROM delivered_factors
    QUALIFY row_number() OVER (
        PARTITION BY zone, target_year, weather_year, technology, timestep ORDER BY source_file DESC, line_no DESC
    ) = 1
)
SELECT zone, target_year, weather_year, technology, timestep,
       if(d.path IS NULL, s.capacity_factor, d.capacity_factor) AS capacity_factor,
       coalesce(d.source_file, s.source_file) AS source_file,
       CASE WHEN d.path IS NULL THEN 'kept' WHEN s.loaded_at IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM current_factors s FULL JOIN winners d USING (zone, target_year, weather_year, technology, timestep)
