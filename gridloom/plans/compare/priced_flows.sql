-- uses: run_regions, run_periods
-- Flows between two regions of their run, with the hour's rent and the period's weight.
SELECT f.*, flow_bus0_to_bus1_mw * (p1.price_eur_per_mwh - p0.price_eur_per_mwh) AS rent, coalesce(weight, 1) AS weight
FROM hourly_flows f
JOIN run_regions r0 ON r0.run_id = f.run_id AND r0.bus = f.bus0
JOIN run_regions r1 ON r1.run_id = f.run_id AND r1.bus = f.bus1
LEFT JOIN hourly_prices p0 ON p0.run_id = f.run_id AND p0.period = f.period AND p0.timestep = f.timestep
    AND p0.bus = f.bus0
LEFT JOIN hourly_prices p1 ON p1.run_id = f.run_id AND p1.period = f.period AND p1.timestep = f.timestep
    AND p1.bus = f.bus1
LEFT JOIN run_periods w ON w.run_id = f.run_id AND w.period = f.period
