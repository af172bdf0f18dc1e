SELECT run_id, bus, period, min(timestep) AS first_hour, max(timestep) AS last_hour, count(*) AS readings,
       sum(dispatch_mw) AS energy_mwh, max(dispatch_mw) AS peak_mw
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 3 HOUR)
        OVER (PARTITION BY run_id, bus, period ORDER BY timestep) AS event
    FROM (
        SELECT *, timestep - lag(timestep) OVER (PARTITION BY run_id, bus, period ORDER BY timestep) AS pause
        FROM hourly_dispatch WHERE carrier = 'load_shedding' AND dispatch_mw > 1e-6
    )
)
GROUP BY run_id, bus, period, event
