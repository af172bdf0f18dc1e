SELECT run_id, asset, bus, carrier, build_year, legacy,
       if(legacy, capital_cost, unit_capex_eur_per_mw) / 1e6 AS capex_meur_per_mw,
       capex_meur_per_mw * greatest(p_nom_opt_mw, 0) AS investment_meur
FROM (SELECT *, bool_and(unit_capex_eur_per_mw IS NULL) OVER (PARTITION BY run_id) AS legacy FROM optimal_capacities)
WHERE carrier <> 'load_shedding'
