-- uses: run_contents, system_hourly_balance
WITH chosen AS (
    SELECT scenario, weather_year, first(run_id ORDER BY run_at DESC, run_id DESC) AS run_id
    FROM run_contents WHERE has_dispatch AND has_prices GROUP BY ALL
), sums AS (
    SELECT weather_year, period, scenario, run_id, avg(price) AS baseload_price,
           sum(greatest(wind, 0) + greatest(solar, 0)) AS renewable_mwh,
           sum(greatest(gas, 0) + greatest(gas_turbine_cc, 0)) AS gas_mwh,
           sum(greatest(battery, 0)) AS battery_mwh, sum(greatest(load_shedding, 0)) AS shed_mwh,
           coalesce(100 / nullif(renewable_mwh + gas_mwh + battery_mwh + shed_mwh, 0), 0) AS pct_per_mwh
    FROM chosen JOIN system_hourly_balance USING (run_id) GROUP BY weather_year, period, scenario, run_id
)
SELECT weather_year, period, scenario, run_id, baseload_price, renewable_mwh * pct_per_mwh AS renewable_pct,
       gas_mwh * pct_per_mwh AS gas_pct, battery_mwh * pct_per_mwh AS battery_pct, shed_mwh * pct_per_mwh AS shed_pct,
       CASE WHEN baseload_price IS NOT NULL
           THEN rank() OVER (PARTITION BY weather_year, period ORDER BY round(baseload_price, 6) NULLS LAST)::INT
       END AS price_rank,
       count(*) OVER (PARTITION BY weather_year, period) AS scenarios
FROM sums
