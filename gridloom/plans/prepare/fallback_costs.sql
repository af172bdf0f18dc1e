-- uses: case_periods, technology_costs
WITH built_in(technology, capital, capex, marginal, lifetime) AS (
    VALUES ('wind', [90000, 85000, 80000], [1100000, 1050000, 1030000], [2, 2, 2], 30),
           ('solar', [35000, 30000, 28000], [380000, 320000, 290000], [0, 0, 0], 40),
           ('gas_turbine', [45000, 43000, 42000], [595000, 574000, 553000], [200, 205, 205], 25),
           ('gas_turbine_cc', [86000, 84000, 82000], [883000, 867000, 851000], [71, 74, 73], 25)
), wanted AS (
    SELECT scenario, edition, period, 1 + (period >= 2040)::INT + (period >= 2050)::INT AS era,
           unnest(['wind', 'solar', 'gas_turbine', 'gas_turbine_cc']) AS technology
    FROM model_cases JOIN case_periods USING (scenario) ANTI JOIN technology_costs USING (scenario)
)
SELECT scenario, technology, period, capital[era]::DOUBLE AS capital_cost, capex[era]::DOUBLE AS unit_capex_eur_per_mw,
       marginal[era]::DOUBLE AS marginal_cost, lifetime::DOUBLE AS lifetime,
       EXISTS (SELECT 1 FROM tech_catalog c WHERE c.edition = w.edition AND c.technology = w.technology) AS in_catalog
FROM wanted w JOIN built_in USING (technology)
