-- uses: current_demand
SELECT zone, target_year, weather_year, timestep::DATE AS day, count(*) AS hours,
       count(*) - count(demand_mw) AS null_hours,
       coalesce(sum(demand_mw::DOUBLE), 0) AS energy_mwh, max(demand_mw) AS peak_mw, max(loaded_at) AS last_loaded_at
FROM current_demand GROUP BY ALL
