-- uses: bus_hours, run_regions
WITH totals AS (
    SELECT run_id, period, timestep, sum(wind + solar + gas + gas_turbine_cc + battery + load_shedding) AS demand,
           sum(wind) AS wind, sum(solar) AS solar, sum(gas) AS gas, sum(gas_turbine_cc) AS gas_turbine_cc,
           sum(battery) AS battery, sum(load_shedding) AS load_shedding
    FROM bus_hours GROUP BY ALL
), price_buses AS (
    SELECT run_id, first(bus ORDER BY bus = 'electricity' DESC, bus_order NULLS LAST, bus) AS bus
    FROM hourly_prices LEFT JOIN run_regions USING (run_id, bus) GROUP BY run_id
)
SELECT totals.*, price_buses.bus AS price_bus, price_eur_per_mwh AS price
FROM totals LEFT JOIN price_buses USING (run_id) LEFT JOIN hourly_prices USING (run_id, bus, period, timestep)
