-- uses: case_regions, case_limits, technology_costs, fallback_costs, battery_costs
WITH generators AS (
    SELECT scenario, technology, period, capital_cost, marginal_cost, lifetime FROM technology_costs
    UNION ALL
    SELECT scenario, technology, period, capital_cost, marginal_cost, lifetime FROM fallback_costs
), investable AS (
    SELECT *, if(technology = 'gas_turbine', 'gas', technology) AS carrier, NULL AS max_hours, NULL AS efficiency
    FROM generators
    UNION ALL
    SELECT scenario, technology, period, capital_cost, marginal_cost, lifetime, 'battery', duration_hours, efficiency
    FROM battery_costs
    JOIN (SELECT scenario, unnest(batteries, recursive := true) FROM model_cases) USING (scenario, technology)
    WHERE battery_costs.investable
)
SELECT scenario, bus, carrier, if(buses > 1, bus || '_', '') || technology || '_' || period AS asset,
       period AS build_year,
       lifetime, limit_mw AS p_nom_max, true AS extendable, capital_cost, marginal_cost, max_hours, efficiency
FROM investable JOIN case_regions USING (scenario) LEFT JOIN case_limits USING (scenario, technology)
UNION ALL
SELECT scenario, bus, 'load_shedding', if(buses > 1, bus || '_', '') || 'load_shedding', 0,
       NULL, shedding_max_mw, false, 0, voll, NULL, NULL
FROM model_cases JOIN case_regions USING (scenario)
