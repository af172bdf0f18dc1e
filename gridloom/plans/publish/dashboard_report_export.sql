-- uses: run_contents, run_regions, hourly_balance, system_hourly_balance
-- Figures are rounded as the decimals that they print as, so that an exact half goes to the even neighbour.
WITH hours AS (
    SELECT run_id, 'system' AS view, period, timestep, demand, load_shedding, price FROM system_hourly_balance
    UNION ALL
    SELECT run_id, 'region:' || bus, period, timestep, demand, load_shedding, price
    FROM hourly_balance JOIN run_regions USING (run_id, bus) WHERE buses > 1
)
SELECT scenario, weather_year, view, period, run_id,
       round_even(max(demand)::VARCHAR::DECIMAL(28, 15) * 1000, 0)::DOUBLE / 1000 AS peak_demand_mw,
       round_even((sum(demand) / 1e6)::VARCHAR::DECIMAL(28, 15) * 1000, 0)::DOUBLE / 1000 AS energy_twh,
       round_even(avg(price)::VARCHAR::DECIMAL(28, 15) * 100, 0)::DOUBLE / 100 AS average_price,
       round_even(sum(greatest(load_shedding, 0))::VARCHAR::DECIMAL(28, 15) * 10000, 0)::DOUBLE / 10000
           AS load_shedding_mwh,
       strftime(min(timestep), '%Y-%m-%d %H:%M') AS first_hour, strftime(max(timestep), '%Y-%m-%d %H:%M') AS last_hour
FROM (
    SELECT scenario, weather_year, first(run_id ORDER BY run_at DESC, run_id DESC) AS run_id
    FROM run_contents WHERE complete GROUP BY ALL
) JOIN hours USING (run_id)
GROUP BY ALL
