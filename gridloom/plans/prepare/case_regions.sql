SELECT scenario, region.bus, region.demand_zones, region.capacity_factor_zone, (position - 1)::INT AS bus_order, buses
FROM (
    SELECT scenario, unnest(regions) AS region, generate_subscripts(regions, 1) AS position, len(regions) AS buses
    FROM model_cases
)
UNION ALL
SELECT scenario, 'electricity', demand_zones, coalesce(capacity_factor_zone, 'DKW1'), 0, 1
FROM model_cases WHERE regions IS NULL
