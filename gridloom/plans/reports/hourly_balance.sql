-- uses: bus_hours
SELECT run_id, bus, period, timestep, demand, wind, solar, gas, gas_turbine_cc, battery, load_shedding,
       interconnector_import, interconnector_export, price
FROM bus_hours
