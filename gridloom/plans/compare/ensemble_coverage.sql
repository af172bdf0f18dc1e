-- uses: latest_dispatched_runs, adequacy_report
SELECT weather_year, period, count(DISTINCT scenario) AS scenarios, count(*) AS series,
       min(hours) AS fewest_hours, max(hours) AS most_hours, count(DISTINCT hours) = 1 AS comparable
FROM latest_dispatched_runs JOIN adequacy_report USING (run_id) GROUP BY ALL
