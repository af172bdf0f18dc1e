SELECT scenario, period, exceedance_pct, falling[greatest(1, (exceedance_pct * hours + 99) // 100)] AS price, hours
FROM (
    SELECT scenario, period, list(price_eur_per_mwh ORDER BY price_eur_per_mwh DESC) AS falling, count(*) AS hours,
           unnest(range(101))::INT AS exceedance_pct
    FROM hourly_prices WHERE price_eur_per_mwh IS NOT NULL GROUP BY scenario, period
)
