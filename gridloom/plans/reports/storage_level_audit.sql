WITH batteries AS (
    SELECT run_id, asset, sqrt(if(round_trip > 0, round_trip, 0.86)) AS e, greatest(p_nom_opt_mw, 0) * max_hours AS mwh
    FROM optimal_capacities WHERE carrier = 'battery'
), hours AS (
    SELECT run_id, asset, period, timestep, dispatch_mw AS p, state_of_charge_mwh AS level,
           row_number() OVER (PARTITION BY run_id, asset, period ORDER BY timestep) - 1 AS i,
           count(*) OVER (PARTITION BY run_id, asset, period) AS n
    FROM hourly_storage_levels
    FULL JOIN (FROM hourly_dispatch SEMI JOIN batteries USING (run_id, asset)) USING (run_id, asset, period, timestep)
), gaps AS (
    SELECT run_id, asset, period, h.timestep, e, h.level < -0.01 OR h.level > mwh + 0.01 AS out_of_range,
           abs(h.level - before.level + if(h.p < 0, h.p * e, h.p / e)) AS gap
    FROM hours h
    JOIN (SELECT * REPLACE ((i + 1) % n AS i) FROM hours) before USING (run_id, asset, period, i)
    LEFT JOIN batteries USING (run_id, asset)
)
SELECT run_id, asset, period, count(*) AS hours, count(gap) AS checked_hours,
       count(*) FILTER (gap > 0.01) AS mismatched_hours, coalesce(max(gap) FILTER (gap > 0.01), 0) AS max_gap_mwh,
       min(timestep) FILTER (gap > 0.01) AS first_mismatch, count(*) FILTER (out_of_range) AS out_of_range_hours,
       CASE WHEN count(e) = 0 THEN 'unknown_battery' WHEN mismatched_hours + out_of_range_hours > 0 THEN 'faulty'
            WHEN checked_hours = 0 THEN 'unchecked' ELSE 'ok' END AS status
FROM gaps GROUP BY run_id, asset, period
