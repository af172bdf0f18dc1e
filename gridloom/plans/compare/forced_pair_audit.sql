-- uses: run_parents, forced_pairs, bus_hours
WITH settings AS (
    SELECT run_id, weather_year, forced.asset AS forced_asset, list_sort(coalesce(interconnectors, [])) AS links,
           list_sort(coalesce(period_weights, [])) AS weights,
           list_sort([
               {bus: r.bus, zones: list_sort(coalesce(r.demand_zones, [])), weather: r.capacity_factor_zone}
               FOR r IN coalesce(regions, [])
           ]) AS buses
    FROM model_runs
), assets AS (
    SELECT run_id, asset, p_nom_opt_mw,
           (bus, carrier, build_year, lifetime, capital_cost, marginal_cost, max_hours, round_trip) AS terms
    FROM optimal_capacities
), asset_changes AS (
    SELECT run_id, count(*) FILTER (own.terms IS DISTINCT FROM old.terms) AS changed_assets,
           max(own.p_nom_opt_mw - old.p_nom_opt_mw) FILTER (asset = forced_asset) AS added_mw
    FROM assets own
    FULL JOIN (SELECT p.run_id, a.* EXCLUDE (run_id) FROM forced_pairs p JOIN assets a ON a.run_id = parent_run_id) old
        USING (run_id, asset)
    JOIN settings USING (run_id)
    GROUP BY ALL
), hour_changes AS (
    SELECT run_id, count(*) FILTER (own.net_import + old.mw IS NULL) AS unmatched_hours,
           count(*) FILTER (abs(own.all_carriers + own.net_import - old.mw) > 0.01) AS demand_gap_hours
    FROM bus_hours own
    FULL JOIN (
        SELECT p.run_id, bus, period, timestep, all_carriers + net_import AS mw
        FROM forced_pairs p JOIN bus_hours h ON h.run_id = parent_run_id
    ) old USING (run_id, bus, period, timestep)
    GROUP BY ALL
), audited AS (
    SELECT p.run_id, extra_mw, [name FOR name IN [
               if(own.links IS DISTINCT FROM old.links, 'interconnectors', NULL),
               if(own.weights IS DISTINCT FROM old.weights, 'period_weights', NULL),
               if(own.buses IS DISTINCT FROM old.buses, 'regions', NULL),
               if(own.weather_year <> old.weather_year, 'weather_year', NULL)
           ] IF name IS NOT NULL] AS changed_settings, changed_assets, added_mw, unmatched_hours, demand_gap_hours
    FROM forced_pairs p JOIN asset_changes USING (run_id) JOIN hour_changes USING (run_id)
    JOIN settings own ON own.run_id = p.run_id JOIN settings old ON old.run_id = p.parent_run_id
)
SELECT run_id, parent_run_id, changed_settings, changed_assets, added_mw, unmatched_hours, demand_gap_hours,
       (changed_settings = [] AND changed_assets = 0 AND unmatched_hours = 0 AND demand_gap_hours = 0
           AND abs(added_mw - extra_mw) <= 1e-6) IS TRUE AS comparable
FROM run_parents LEFT JOIN audited USING (run_id) WHERE kind = 'forced'
