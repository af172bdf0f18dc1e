-- uses: run_regions, run_periods
SELECT *, if(period = 2050, 2040, period) AS target_year FROM run_regions JOIN run_periods USING (run_id)
