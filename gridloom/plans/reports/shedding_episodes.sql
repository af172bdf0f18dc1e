-- uses: numbered_hours
SELECT run_id, bus, period, row_number() OVER (PARTITION BY run_id, bus, period ORDER BY min(timestep))::INT AS episode,
       min(timestep) AS first_hour, max(timestep) AS last_hour, count(*) AS hours,
       sum(load_shedding) AS energy_mwh, max(load_shedding) AS peak_mw
FROM numbered_hours WHERE load_shedding > 1e-6 GROUP BY run_id, bus, period, stretch
