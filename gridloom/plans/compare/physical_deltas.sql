-- uses: forced_pairs
WITH measures AS (
    SELECT run_id, 'capacity_mw' AS measure, carrier AS item, build_year AS year,
           sum(greatest(p_nom_opt_mw, 0)) AS value
    FROM optimal_capacities WHERE carrier <> 'load_shedding' GROUP BY ALL
    UNION ALL
    SELECT run_id, 'overnight_meur', carrier, build_year, sum(greatest(p_nom_opt_mw, 0) * unit_capex_eur_per_mw) / 1e6
    FROM optimal_capacities WHERE carrier <> 'load_shedding' GROUP BY ALL
    UNION ALL SELECT run_id, 'generation_mwh', carrier, period, sum(dispatch_mw) FROM hourly_dispatch GROUP BY ALL
    UNION ALL SELECT run_id, 'mean_price', bus, period, avg(price_eur_per_mwh) FROM hourly_prices GROUP BY ALL
), parents AS (
    SELECT p.run_id, m.* EXCLUDE (run_id) FROM forced_pairs p JOIN measures m ON m.run_id = p.parent_run_id
), children AS (
    SELECT * FROM measures SEMI JOIN forced_pairs USING (run_id)
)
SELECT run_id, measure, item, year,
       if(measure = 'mean_price', parents.value, coalesce(parents.value, 0)) AS parent_value,
       if(measure = 'mean_price', children.value, coalesce(children.value, 0)) AS forced_value,
       forced_value - parent_value AS delta
FROM parents FULL JOIN children USING (run_id, measure, item, year)
