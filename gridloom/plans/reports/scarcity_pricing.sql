-- uses: bus_hours
SELECT run_id, bus, period, avg(price) AS mean_price,
       if(min(load_shedding) > 1e-6, 0, avg(price) FILTER (load_shedding <= 1e-6)) AS mean_price_no_shed,
       voll, sum(greatest(load_shedding, 0)) * coalesce(voll, 0) / 1e6 AS voll_meur
FROM bus_hours
LEFT JOIN (
    SELECT run_id, bus, first(marginal_cost ORDER BY asset) AS voll
    FROM optimal_capacities WHERE carrier = 'load_shedding' GROUP BY ALL
) USING (run_id, bus)
GROUP BY run_id, bus, period, voll
