-- uses: run_series
WITH sources AS (
    SELECT s.run_id, s.scenario, s.bus, s.period,
           if(starts_with(c.asset, s.bus || '_'), substr(c.asset, length(s.bus) + 2), c.asset) AS asset,
           sum(p_nom_opt_mw) AS mw
    FROM run_series s
    JOIN optimal_capacities c ON c.run_id = s.run_id AND c.bus = s.bus AND c.build_year = s.period
    WHERE s.kind = 'base' AND c.carrier <> 'load_shedding' AND s.scenario IN (SELECT scenario FROM model_cases)
    GROUP BY ALL
), technologies AS (
    SELECT scenario, unnest(['wind', 'solar', 'gas_turbine', 'gas_turbine_cc']) AS technology, NULL AS periods
    FROM model_cases
    UNION ALL
    SELECT scenario, unnest(batteries).technology, unnest(batteries).investable_periods FROM model_cases
), targets AS (
    SELECT DISTINCT run_id, bus, period, technology || '_' || period AS asset, true AS known
    FROM sources JOIN technologies USING (scenario)
    WHERE periods IS NULL OR list_contains(periods, period)
)
SELECT run_id, bus, period, asset, coalesce(mw, 0) AS p_nom_mw,
       CASE WHEN mw IS NULL THEN 'zeroed' WHEN known THEN 'fixed' ELSE 'unknown' END AS status,
       bool_and(known IS NOT NULL) OVER (PARTITION BY run_id, bus, period) AS usable
FROM sources FULL JOIN targets USING (run_id, bus, period, asset)
