-- uses: latest_dispatched_runs, generation_shares
SELECT weather_year, period, if(len(regions) > 1, scenario || ' / ' || bus, scenario) AS area, scenario, bus, run_id,
       carrier, energy_twh, share_pct,
       share_pct - avg(share_pct) OVER (PARTITION BY weather_year, period, carrier) AS above_mean_pct
FROM latest_dispatched_runs JOIN generation_shares USING (run_id)
