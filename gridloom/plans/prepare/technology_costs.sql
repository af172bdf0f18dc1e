-- uses: case_periods, case_fuel_prices
WITH entries AS (
    SELECT * FROM tech_catalog WHERE technology IN ('wind', 'solar', 'gas_turbine', 'gas_turbine_cc')
    QUALIFY count(DISTINCT technology) OVER (PARTITION BY edition) = 4
), in_force AS (
    SELECT scenario, period, investment_periods[1] AS first_period, discount_rate AS r, lifetime_years::DOUBLE AS n,
           entries.*
    FROM model_cases JOIN case_periods USING (scenario) JOIN entries USING (edition)
    QUALIFY row_number() OVER (
        PARTITION BY scenario, technology, period ORDER BY year > period, abs(year - period)
    ) = 1
), priced AS (
    SELECT scenario, technology, period, investment_meur_per_mw::DOUBLE * 1e6 AS unit_capex_eur_per_mw,
           unit_capex_eur_per_mw * if(r = 0, 1 / nullif(n, 0), r / nullif(1 - pow(nullif(1 + r, 0), -n), 0)) + fixed_om
               AS capital_cost,
           if(technology LIKE 'gas%', eur_per_mwh, NULL) AS fuel_eur_per_mwh,
           if(technology LIKE 'gas%', eur_per_mwh / nullif(efficiency, 0) + variable_om, coalesce(variable_om, 0))
               AS marginal_cost,
           round_even(max(n) FILTER (period = first_period) OVER (PARTITION BY scenario, technology), 0) AS lifetime
    FROM in_force LEFT JOIN case_fuel_prices USING (scenario, period)
)
SELECT * REPLACE (CASE WHEN isfinite(capital_cost) THEN capital_cost END AS capital_cost) FROM priced
