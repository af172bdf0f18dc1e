-- uses: bus_hours, run_regions, current_demand
WITH demand AS (
    SELECT run_id, bus, target_year, timestep, sum(demand_mw::DOUBLE) AS stored_mw
    FROM (
        SELECT DISTINCT run_id, bus, weather_year, list_unique(demand_zones) AS zones, unnest(demand_zones) AS zone
        FROM run_regions
    ) JOIN current_demand USING (zone, weather_year)
    GROUP BY run_id, bus, target_year, timestep HAVING count(demand_mw) = max(zones)
)
SELECT run_id, bus, period, count(*) AS hours, count(gap) AS checked_hours,
       count(*) FILTER (gap > 0.01) AS unbalanced_hours,
       coalesce(max(gap) FILTER (gap > 0.01), 0) AS max_gap_mw, min(timestep) FILTER (gap > 0.01) AS first_gap
FROM (
    SELECT *, abs(all_carriers + net_import - stored_mw) AS gap
    FROM (SELECT *, if(period = 2050, 2040, period) AS target_year FROM bus_hours)
    LEFT JOIN demand USING (run_id, bus, target_year, timestep)
) GROUP BY ALL
