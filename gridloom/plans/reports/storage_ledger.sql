WITH running AS (
    SELECT run_id, asset, period, timestep, p, greatest(p_nom_opt_mw, 0) AS mw, max_hours,
           sum(if(p < 0, -p * e, -p / e)) OVER (PARTITION BY run_id, asset, period ORDER BY timestep) AS change
    FROM (
        SELECT *, coalesce(dispatch_mw, 0) AS p, sqrt(if(round_trip > 0, round_trip, 0.86)) AS e
        FROM hourly_dispatch JOIN optimal_capacities c USING (run_id, asset) WHERE c.carrier = 'battery'
    )
)
SELECT run_id, asset, period, timestep, change - least(min(change) OVER ledger, 0) AS level_mwh,
       abs(p) > mw + 1e-6 AS power_breach, (level_mwh > mw * max_hours + 0.001) IS TRUE AS energy_breach,
       abs(arg_max(change, timestep) OVER ledger) <= 0.001 AS cyclic
FROM running WINDOW ledger AS (PARTITION BY run_id, asset, period)
