-- uses: bus_hours
SELECT run_id, bus, period,
       row_number() OVER (PARTITION BY run_id, bus, period ORDER BY price DESC NULLS LAST, timestep)::INT AS hour_rank,
       timestep, price, demand
FROM bus_hours
