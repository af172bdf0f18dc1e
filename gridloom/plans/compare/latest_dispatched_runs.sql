-- uses: run_contents
SELECT * FROM run_contents WHERE has_dispatch
QUALIFY row_number() OVER (PARTITION BY scenario, weather_year ORDER BY run_at DESC, run_id DESC) = 1
