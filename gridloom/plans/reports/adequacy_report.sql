-- uses: bus_hours
SELECT run_id, bus, period, count(*) AS hours, max(demand) AS peak_demand_mw, sum(demand) / 1e6 AS demand_twh,
       count(*) FILTER (load_shedding > 1e-6) AS lole_hours, sum(greatest(load_shedding, 0)) AS eens_mwh,
       if(sum(demand) = 0, 0, 100 * eens_mwh / sum(demand)) AS eens_pct,
       max(greatest(load_shedding, 0)) AS peak_shed_mw,
       sum(gas + gas_turbine_cc) / 1e6 AS gas_twh
FROM bus_hours GROUP BY run_id, bus, period
