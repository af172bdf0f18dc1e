-- uses: case_regions, case_links
SELECT z.scenario, bus, demand_zone, bus_order, capacity_factor_zone,
       coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS links,
       coalesce(sum(capacity_mw), 0) AS link_mw
FROM (SELECT DISTINCT scenario, bus, bus_order, capacity_factor_zone, unnest(demand_zones) AS demand_zone
    FROM case_regions) z
LEFT JOIN case_links l ON l.scenario = z.scenario AND (bus = bus0 OR bus = bus1)
GROUP BY ALL
