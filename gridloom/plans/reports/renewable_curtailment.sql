-- uses: run_regions, current_factors
SELECT d.run_id, d.bus, d.period, d.carrier, count(DISTINCT d.timestep) AS hours, sum(dispatch_mw) AS realised_mwh,
       sum(greatest(p_nom_opt_mw, 0) * least(greatest(capacity_factor::DOUBLE, 0), 1)) AS potential_mwh,
       potential_mwh - realised_mwh AS curtailed_mwh, 100 * curtailed_mwh / nullif(potential_mwh, 0) AS curtailed_pct
FROM hourly_dispatch d
JOIN optimal_capacities c ON c.run_id = d.run_id AND c.asset = d.asset
JOIN run_regions r ON r.run_id = d.run_id AND r.bus = d.bus
JOIN current_factors f ON f.zone = r.capacity_factor_zone AND f.weather_year = r.weather_year
    AND f.timestep = d.timestep
    AND f.target_year = if(d.period = 2050, 2040, d.period)
        AND f.technology = if(d.carrier = 'wind', 'onshore_wind', 'solar')
WHERE d.carrier IN ('wind', 'solar') AND dispatch_mw IS NOT NULL AND capacity_factor IS NOT NULL
  AND c.build_year <= d.period AND d.period < c.build_year + c.lifetime
GROUP BY d.run_id, d.bus, d.period, d.carrier
