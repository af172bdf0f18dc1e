SELECT *, coalesce(
    (SELECT p.run_id FROM model_runs p WHERE p.run_id = r.base_run_id),
    (
        SELECT first(p.run_id ORDER BY p.run_at DESC, p.run_id DESC) FROM model_runs p
        WHERE p.scenario = r.base_scenario
            AND p.weather_year = coalesce(r.fixed_fleet.source_weather_year, r.weather_year)
    )
) AS parent_run_id
FROM model_runs r
