-- Each dispatched bus and hour, with its carriers, net import and price.
WITH supply AS (
    SELECT run_id, bus, period, timestep, coalesce(sum(dispatch_mw), 0) AS all_carriers,
           coalesce(sum(dispatch_mw) FILTER (carrier = 'wind'), 0) AS wind,
           coalesce(sum(dispatch_mw) FILTER (carrier = 'solar'), 0) AS solar,
           coalesce(sum(dispatch_mw) FILTER (carrier = 'gas'), 0) AS gas,
           coalesce(sum(dispatch_mw) FILTER (carrier = 'gas_turbine_cc'), 0) AS gas_turbine_cc,
           coalesce(sum(dispatch_mw) FILTER (carrier = 'battery'), 0) AS battery,
           coalesce(sum(dispatch_mw) FILTER (carrier = 'load_shedding'), 0) AS load_shedding
    FROM hourly_dispatch GROUP BY ALL
), inflows AS (
    SELECT run_id, bus1 AS bus, period, timestep, sum(flow_bus0_to_bus1_mw) AS mw_in FROM hourly_flows GROUP BY ALL
), outflows AS (
    SELECT run_id, bus0 AS bus, period, timestep, sum(flow_bus0_to_bus1_mw) AS mw_out FROM hourly_flows GROUP BY ALL
)
SELECT supply.*, coalesce(mw_in, 0) - coalesce(mw_out, 0) AS net_import,
       wind + solar + gas + gas_turbine_cc + battery + load_shedding + net_import AS demand,
       greatest(net_import, 0) AS interconnector_import, least(net_import, 0) AS interconnector_export,
       price_eur_per_mwh AS price
FROM supply
LEFT JOIN inflows USING (run_id, bus, period, timestep)
LEFT JOIN outflows USING (run_id, bus, period, timestep)
LEFT JOIN hourly_prices USING (run_id, bus, period, timestep)
