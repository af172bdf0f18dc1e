-- uses: case_periods
SELECT scenario, battery.technology, period,
       CASE WHEN period < 2040 THEN 160000 WHEN period < 2050 THEN 120000 ELSE 100000 END * battery.duration_hours
           AS unit_capex_eur_per_mw,
       unit_capex_eur_per_mw
           * (if(r = 0, 1 / 15, r / nullif(1 - pow(nullif(1 + r, 0), -15), 0)) + 0.02) AS capital_cost,
       0.5::DOUBLE AS marginal_cost, 15::DOUBLE AS lifetime,
       sqrt(CASE WHEN battery.round_trip IS NULL THEN 0.86 WHEN battery.round_trip >= 0 THEN battery.round_trip END)
           AS efficiency,
       battery.investable_periods IS NULL OR list_contains(battery.investable_periods, period) AS investable
FROM (SELECT scenario, discount_rate AS r, unnest(batteries) AS battery FROM model_cases)
JOIN case_periods USING (scenario)
