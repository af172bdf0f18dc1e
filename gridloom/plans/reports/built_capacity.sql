SELECT run_id, view, build_year, carrier, sum(greatest(p_nom_opt_mw, 0)) AS built_mw, count(*) AS assets
FROM (
    SELECT *, 'system' AS view FROM optimal_capacities
    UNION ALL
    SELECT *, 'region:' || bus FROM optimal_capacities QUALIFY count(DISTINCT bus) OVER (PARTITION BY run_id) > 1
)
WHERE carrier <> 'load_shedding' GROUP BY ALL
