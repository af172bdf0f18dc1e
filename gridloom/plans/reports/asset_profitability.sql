SELECT d.run_id, d.asset, d.period, c.carrier, count(dispatch_mw * price_eur_per_mwh) AS hours,
       coalesce(sum(dispatch_mw) FILTER (price_eur_per_mwh IS NOT NULL), 0) AS energy_mwh,
       coalesce(sum(dispatch_mw * price_eur_per_mwh), 0) AS revenue_eur,
       revenue_eur - energy_mwh * marginal_cost AS margin_eur, greatest(p_nom_opt_mw, 0) * capital_cost AS capital_eur,
       100 * margin_eur * 8760 / nullif(hours, 0) / nullif(capital_eur, 0) AS recovery_pct
FROM hourly_dispatch d
JOIN optimal_capacities c ON c.run_id = d.run_id AND c.asset = d.asset
LEFT JOIN hourly_prices p ON p.run_id = d.run_id AND p.bus = d.bus AND p.period = d.period AND p.timestep = d.timestep
WHERE c.carrier <> 'load_shedding' AND c.build_year <= d.period AND d.period < c.build_year + c.lifetime
GROUP BY d.run_id, d.asset, d.period, c.carrier, marginal_cost, p_nom_opt_mw, capital_cost
