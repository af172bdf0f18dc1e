-- uses: coupled_variants
SELECT *, first(cost_eur) OVER (PARTITION BY run_id, period ORDER BY link_pct) - cost_eur AS saving_eur
FROM (
    SELECT run_id, period, link_pct, link_mw, count(*) FILTER (congested) AS congested_hours,
           count(*) FILTER (shed_a_mw + shed_b_mw > 1e-6) AS lole_hours, sum(shed_a_mw + shed_b_mw) AS eens_mwh,
           sum(abs(flow_mw)) AS traded_mwh, sum(cost_eur) AS cost_eur
    FROM coupled_variants WHERE extra_mw = 0 GROUP BY ALL
)
