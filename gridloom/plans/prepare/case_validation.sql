-- uses: case_regions, case_periods, case_links, case_limits, case_fuel_prices
SELECT scenario, 'missing_setting' AS rule, 'investment_periods' AS subject FROM model_cases
WHERE investment_periods IS NULL
UNION SELECT scenario, 'missing_setting', 'discount_rate' FROM model_cases WHERE discount_rate IS NULL
UNION SELECT scenario, 'missing_setting', 'voll' FROM model_cases WHERE voll IS NULL
UNION SELECT scenario, 'missing_setting', 'shedding_max_mw' FROM model_cases WHERE shedding_max_mw IS NULL
UNION
SELECT scenario, 'missing_weight', period::VARCHAR FROM case_periods
ANTI JOIN (
    SELECT * FROM (SELECT scenario, unnest(period_weights, recursive := true) FROM model_cases) WHERE weight IS NOT NULL
) USING (scenario, period)
UNION
SELECT scenario, 'missing_fuel_price', period::VARCHAR FROM case_periods
ANTI JOIN (SELECT * FROM case_fuel_prices WHERE stated_price IS NOT NULL) USING (scenario, period)
UNION
SELECT scenario, 'missing_limit', technology
FROM (
    SELECT scenario, unnest(['wind', 'solar', 'gas_turbine', 'gas_turbine_cc']) AS technology FROM model_cases
    UNION SELECT scenario, unnest(batteries).technology FROM model_cases
) ANTI JOIN (SELECT * FROM case_limits WHERE limit_mw IS NOT NULL) USING (scenario, technology)
UNION SELECT scenario, 'no_demand_zones', bus FROM case_regions WHERE coalesce(len(demand_zones), 0) = 0
UNION
SELECT scenario, 'unknown_bus', coalesce(bus, '')
FROM (SELECT scenario, unnest([bus0, bus1]) AS bus FROM case_links) ANTI JOIN case_regions USING (scenario, bus)
