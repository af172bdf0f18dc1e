-- uses: coupled_variants, case_limits, run_periods
WITH deltas AS (
    SELECT run_id, period, sum(if(extra_mw > 0, 1, -1) * (shed_a_mw + shed_b_mw)) AS delta_shed_mwh,
           sum(if(extra_mw > 0, 1, -1) * cost_eur) AS delta_variable_cost_eur
    FROM coupled_variants WHERE link_pct = 100 GROUP BY ALL
)
SELECT r.run_id, period, r.scenario || '_forced_' || asset || '_plus_1000MW' AS forced_scenario,
       delta_shed_mwh, delta_variable_cost_eur,
       if(build_year <= period AND period < build_year + lifetime, 1000 * capital_cost, 0) AS delta_capital_cost_eur,
       -(delta_variable_cost_eur + delta_capital_cost_eur) * coalesce(weight, 1) AS sew_eur
FROM deltas JOIN run_periods USING (run_id, period) JOIN model_runs r USING (run_id)
JOIN optimal_capacities c ON c.run_id = r.run_id AND asset = regions[1].bus || '_wind_2030'
LEFT JOIN case_limits l ON l.scenario = r.scenario AND l.technology = 'wind'
WHERE kind = 'base' AND (p_nom_opt_mw + 1000 > limit_mw) IS NOT TRUE
