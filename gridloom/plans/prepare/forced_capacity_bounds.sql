-- uses: run_series, case_limits
WITH checked AS (
    SELECT r.*, p_nom_opt_mw AS base_mw,
           CASE WHEN base_mw IS NULL THEN 'unknown_asset' WHEN base_mw + extra_mw > limit_mw THEN 'over_limit'
               ELSE 'ok' END
               AS status
    FROM (
        SELECT run_id, scenario, bus, period, bus || '_wind_' || period AS asset,
               unnest([12.5, 1000])::DOUBLE AS extra_mw
        FROM run_series WHERE kind = 'base'
    ) r
    LEFT JOIN optimal_capacities c ON c.run_id = r.run_id AND c.asset = r.asset
    LEFT JOIN case_limits l ON l.scenario = r.scenario AND l.technology = 'wind'
)
SELECT run_id, bus, period AS build_year, extra_mw, asset,
       scenario || '_forced_' || asset || '_plus_' || if(extra_mw = 1000, '1000', '12p5') || 'MW' AS forced_scenario,
       base_mw, if(status = 'ok', base_mw + extra_mw, NULL) AS p_nom_min, p_nom_min AS p_nom_max, status
FROM checked
