-- uses: bus_hours
-- Hours with their position in the series. Neighbouring hours with shedding have the same stretch.
SELECT *, row_number() OVER (PARTITION BY run_id, bus, period ORDER BY timestep) - 1 AS i,
       i - row_number() OVER (PARTITION BY run_id, bus, period, load_shedding > 1e-6 ORDER BY timestep) AS stretch
FROM bus_hours
