SELECT scenario, coalesce(link.name, scenario || '_interconnector') AS name, link.bus0, link.bus1, link.capacity_mw
FROM (SELECT scenario, unnest(interconnectors) AS link FROM model_cases)
