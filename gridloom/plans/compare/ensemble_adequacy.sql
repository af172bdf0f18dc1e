-- uses: run_contents, bus_hours
WITH years AS (
    SELECT scenario, weather_year, bus, period, count(*) FILTER (load_shedding > 1e-6) AS lole,
           sum(if(load_shedding > 1e-6, load_shedding, 0)) AS eens
    FROM (
        SELECT scenario, weather_year, first(run_id ORDER BY run_at DESC, run_id DESC) AS run_id
        FROM run_contents WHERE has_dispatch GROUP BY ALL
    ) JOIN bus_hours USING (run_id)
    GROUP BY ALL
)
SELECT scenario, bus, period, list(weather_year ORDER BY weather_year) AS weather_years, avg(lole) AS mean_lole_hours,
       avg(eens) AS mean_eens_mwh, max(eens) AS max_eens_mwh,
       first(weather_year ORDER BY eens DESC, weather_year) AS worst_weather_year,
       count(*) FILTER (lole > 0) AS years_with_shedding
FROM years GROUP BY ALL
