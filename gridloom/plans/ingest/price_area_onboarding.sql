-- uses: delivered_factors, delivered_demand
WITH factors AS (
    SELECT zone, count(*) AS cf_rows, min(capacity_factor) AS min_cf, max(capacity_factor) AS max_cf,
           count(DISTINCT (technology, target_year)) FILTER (target_year IN (2030, 2040)) AS factor_sets
    FROM delivered_factors GROUP BY zone
), demand AS (
    SELECT zone, count(*) AS demand_rows, max(demand_mw) AS peak_demand_mw,
           count(DISTINCT target_year) FILTER (target_year IN (2030, 2040)) AS demand_sets
    FROM delivered_demand GROUP BY zone
)
SELECT zone,
       CASE WHEN zone IN (SELECT zone FROM demand_profiles UNION SELECT zone FROM capacity_factors) THEN 'known'
            WHEN coalesce(demand_sets, 0) < 2 THEN 'no_demand'
            WHEN coalesce(factor_sets, 0) < 4 THEN 'no_factors'
            ELSE 'added' END AS status,
       coalesce(cf_rows, 0) AS cf_rows, coalesce(demand_rows, 0) AS demand_rows, peak_demand_mw, min_cf, max_cf
FROM factors FULL JOIN demand USING (zone)
