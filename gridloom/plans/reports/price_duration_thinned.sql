-- uses: price_duration_curve
SELECT run_id, bus, period, hour_rank, timestep, price, greatest(coalesce(dearest, 1), 1) AS cap,
       CASE WHEN price IS NOT NULL THEN least(price, cap) END AS shown_price, (price > cap) IS TRUE AS capped
FROM price_duration_curve
LEFT JOIN (
    SELECT run_id, bus, max(marginal_cost) AS dearest FROM optimal_capacities
    WHERE carrier IN ('gas', 'gas_turbine_cc') GROUP BY ALL
) USING (run_id, bus)
WHERE hour_rank % 90 = 1
