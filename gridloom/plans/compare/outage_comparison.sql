-- uses: outage_pairs, adequacy_report, trade_report, scarcity_pricing
WITH metrics AS (
    SELECT fixed_run_id, parent_run_id, side, demand_twh, lole_hours::DOUBLE AS lole_hours, eens_pct, gas_twh,
           peak_demand_mw / 1000 AS peak_demand_gw, eens_mwh / 1000 AS eens_gwh, peak_shed_mw / 1000 AS peak_shed_gw,
           import_twh, export_twh, utilisation_pct, coalesce(mean_price, 0) AS mean_price,
           coalesce(mean_price_no_shed, 0) AS mean_price_no_shed, coalesce(voll, 0) AS voll, voll_meur
    FROM outage_pairs JOIN adequacy_report USING (run_id, bus, period)
    JOIN trade_report USING (run_id, bus, period) JOIN scarcity_pricing USING (run_id, bus, period)
)
SELECT fixed_run_id AS run_id, metric, parent_run_id, max(value) FILTER (side = 'linked') AS linked,
       max(value) FILTER (side = 'islanded') AS islanded, islanded - linked AS delta
FROM (UNPIVOT metrics ON COLUMNS(* EXCLUDE (fixed_run_id, parent_run_id, side)) INTO NAME metric VALUE value)
GROUP BY fixed_run_id, metric, parent_run_id
