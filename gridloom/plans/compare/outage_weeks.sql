-- uses: outage_pairs, week_presets, bus_hours
SELECT p.fixed_run_id AS run_id, w.preset, p.side, w.timestep, p.parent_run_id, h.demand, h.load_shedding, h.net_import,
       h.price,
       list_filter([
           if(max(abs(gas_turbine_cc)) OVER week > 1e-6, 'gas_turbine_cc', NULL),
           if(max(abs(gas)) OVER week > 1e-6, 'gas', NULL),
           if(max(abs(wind)) OVER week > 1e-6, 'wind', NULL),
           if(max(abs(solar)) OVER week > 1e-6, 'solar', NULL),
           if(max(net_import) OVER week > 1e-6, 'interconnector_import', NULL),
           if(min(net_import) OVER week < -1e-6, 'interconnector_export', NULL),
           'load_shedding'
       ], lambda name: name IS NOT NULL) AS carriers
FROM outage_pairs p
JOIN week_presets w ON w.run_id = p.fixed_run_id AND w.bus = 'electricity' AND w.period = p.period
JOIN bus_hours h ON h.run_id = p.run_id AND h.bus = p.bus AND h.period = p.period AND h.timestep = w.timestep
WINDOW week AS (PARTITION BY p.fixed_run_id, w.preset, p.side)
