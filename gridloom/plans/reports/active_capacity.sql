SELECT run_id, bus, period, carrier, sum(greatest(p_nom_opt_mw, 0)) AS active_mw, count(DISTINCT build_year) AS vintages
FROM (SELECT DISTINCT run_id, bus, period FROM hourly_dispatch) JOIN optimal_capacities USING (run_id, bus)
WHERE carrier <> 'load_shedding' AND build_year <= period AND period < build_year + lifetime
GROUP BY ALL
