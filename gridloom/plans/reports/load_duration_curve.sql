-- uses: bus_hours
SELECT run_id, bus, period,
       row_number() OVER (PARTITION BY run_id, bus, period ORDER BY round(demand, 6) DESC, timestep)::INT AS hour_rank,
       timestep, demand, gas + gas_turbine_cc AS gas_mw, load_shedding AS shed_mw
FROM bus_hours
