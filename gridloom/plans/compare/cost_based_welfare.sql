-- uses: system_cost, forced_pairs
WITH totals AS (
    SELECT run_id, sum(capital_eur) AS capex, sum(variable_eur) AS opex, sum(shedding_eur) AS shedding,
           sum(weight) AS years
    FROM system_cost GROUP BY run_id
)
SELECT p.run_id, parent_run_id, (f.capex - b.capex) / 1e6 AS delta_capex_meur,
       (f.opex - b.opex) / 1e6 AS delta_opex_meur,
       (f.shedding - b.shedding) / 1e6 AS delta_shedding_meur,
       -(delta_capex_meur + delta_opex_meur + delta_shedding_meur) AS sew_meur,
       sew_meur / nullif(f.years, 0) AS sew_meur_per_year, sew_meur / nullif(extra_mw, 0) AS sew_meur_per_mw,
       sew_meur > 1e-6 AS suspect
FROM forced_pairs p JOIN totals f ON f.run_id = p.run_id JOIN totals b ON b.run_id = p.parent_run_id
