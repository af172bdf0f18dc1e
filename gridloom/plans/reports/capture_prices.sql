-- uses: bus_hours
WITH weighted AS (
    SELECT run_id, bus, period, technology, sum(mw) AS mwh, avg(price) AS mean_price,
           sum(mw * coalesce(price, 0)) / nullif(sum(mw), 0) AS weighted_price
    FROM (UNPIVOT bus_hours ON demand, wind, solar, gas, gas_turbine_cc, battery INTO NAME technology VALUE mw)
    GROUP BY ALL
)
SELECT *, capture_price / nullif(reference_price, 0) AS capture_rate
FROM (
    SELECT run_id, bus, period, technology, if(technology = 'demand' OR mwh > 0, weighted_price, 0) AS capture_price,
           if(technology = 'demand', mean_price,
              max(weighted_price) FILTER (technology = 'demand')
                  OVER (PARTITION BY run_id, bus, period)) AS reference_price
    FROM weighted
)
