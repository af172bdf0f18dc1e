SELECT run_id, scenario, weather_year, kind, region.bus, region.demand_zones, region.capacity_factor_zone, bus_order,
       buses
FROM (
    SELECT *, unnest(regions) AS region, generate_subscripts(regions, 1) AS bus_order, len(regions) AS buses
    FROM model_runs
)
