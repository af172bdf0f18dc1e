SELECT scenario, weather_year, period, count(*) AS readings, count(*) - count(dispatch_mw) AS null_readings,
       count(*) FILTER (dispatch_mw > 1e-6) AS shed_readings,
       coalesce(sum(dispatch_mw) FILTER (dispatch_mw > 1e-6), 0) AS shed_mwh,
       coalesce(max(dispatch_mw) FILTER (dispatch_mw > 1e-6), 0) AS peak_shed_mw,
       min(timestep) FILTER (dispatch_mw > 1e-6) AS first_shed, max(timestep) FILTER (dispatch_mw > 1e-6) AS last_shed
FROM hourly_dispatch WHERE carrier = 'load_shedding' GROUP BY ALL
