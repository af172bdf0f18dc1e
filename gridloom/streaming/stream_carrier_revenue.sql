SELECT run_id, period, carrier, count(*) AS matched_rows, sum(dispatch_mw) AS energy_mwh,
       sum(dispatch_mw * price_eur_per_mwh) AS revenue_eur
FROM hourly_dispatch JOIN hourly_prices USING (run_id, bus, period, timestep)
WHERE dispatch_mw IS NOT NULL AND price_eur_per_mwh IS NOT NULL
GROUP BY ALL
