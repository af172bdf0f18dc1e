-- uses: run_contents, run_periods
WITH periods AS (
    SELECT run_id, period, coalesce(weight, 1) AS weight
    FROM (SELECT run_id, period FROM run_periods UNION SELECT run_id, period FROM hourly_dispatch)
    LEFT JOIN run_periods USING (run_id, period)
    WHERE run_id IN (SELECT run_id FROM run_contents WHERE has_capacities)
), running AS (
    SELECT run_id, period, sum(dispatch_mw * marginal_cost) FILTER (c.carrier <> 'load_shedding') AS variable,
           sum(dispatch_mw * marginal_cost) FILTER (c.carrier = 'load_shedding') AS shedding
    FROM hourly_dispatch JOIN optimal_capacities c USING (run_id, asset) GROUP BY ALL
), capital AS (
    SELECT run_id, period, sum(p_nom_opt_mw * capital_cost) AS yearly
    FROM periods JOIN optimal_capacities USING (run_id)
    WHERE carrier <> 'load_shedding' AND build_year <= period AND period < build_year + lifetime GROUP BY ALL
)
SELECT run_id, period, weight, weight * coalesce(yearly, 0) AS capital_eur,
       weight * coalesce(variable, 0) AS variable_eur,
       weight * coalesce(shedding, 0) AS shedding_eur, capital_eur + variable_eur + shedding_eur AS total_eur
FROM periods LEFT JOIN running USING (run_id, period) LEFT JOIN capital USING (run_id, period)
