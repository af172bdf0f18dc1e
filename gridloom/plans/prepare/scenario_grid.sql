-- uses: case_years, run_contents
WITH attempts AS (
    SELECT scenario, weather_year, count(*) AS attempts,
           first(run_id ORDER BY run_at DESC, run_id DESC) FILTER (complete) AS run_id
    FROM run_contents WHERE kind = 'base' GROUP BY ALL
)
SELECT scenario, weather_year,
       'output/' || scenario
           || if(climate_years IS NULL OR len(climate_years) = 1, '', '/weather_' || weather_year) AS folder,
       coalesce(a.attempts, 0) AS attempts, run_id,
       CASE WHEN run_id IS NOT NULL THEN 'done' WHEN a.attempts IS NULL THEN 'pending' ELSE 'failed' END AS status
FROM case_years JOIN model_cases USING (scenario) LEFT JOIN attempts a USING (scenario, weather_year)
