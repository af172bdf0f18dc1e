-- uses: delivered_demand, current_demand
WITH winners AS (
    SELECT * FROM delivered_demand
    QUALIFY row_number()
        OVER (PARTITION BY zone, target_year, weather_year, timestep ORDER BY path DESC, row_idx DESC) = 1
)
SELECT zone, target_year, weather_year,
       count(*) FILTER (s.loaded_at IS NULL) AS inserted,
       count(*) FILTER (s.loaded_at IS NOT NULL AND d.path IS NOT NULL) AS replaced,
       count(*) FILTER (d.path IS NULL) AS kept,
       coalesce(sum(s.demand_mw::DOUBLE), 0) AS before_mwh,
       coalesce(sum(if(d.path IS NULL, s.demand_mw, d.demand_mw)::DOUBLE), 0) AS after_mwh,
       max(if(d.path IS NULL, s.demand_mw, d.demand_mw)) AS peak_mw
FROM current_demand s FULL JOIN winners d USING (zone, target_year, weather_year, timestep)
GROUP BY ALL HAVING count(d.path) > 0
