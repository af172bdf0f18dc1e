-- uses: run_regions, run_periods, run_series, bus_hours, priced_flows
WITH series AS (
    SELECT run_id, bus, period FROM run_series
    UNION SELECT run_id, bus, period FROM hourly_dispatch SEMI JOIN run_regions USING (run_id, bus)
), consumers AS (
    SELECT run_id, bus, period, sum((all_carriers + net_import) * price) AS paid FROM bus_hours GROUP BY ALL
), producers AS (
    SELECT run_id, bus, period, sum(dispatch_mw * (price_eur_per_mwh - marginal_cost)) AS margin
    FROM hourly_dispatch JOIN hourly_prices USING (run_id, bus, period, timestep)
    JOIN (SELECT run_id, asset, marginal_cost FROM optimal_capacities) USING (run_id, asset)
    GROUP BY ALL
), investors AS (
    SELECT run_id, bus, period, sum(p_nom_opt_mw * capital_cost) AS capital
    FROM series JOIN optimal_capacities USING (run_id, bus)
    WHERE carrier <> 'load_shedding' AND build_year <= period AND period < build_year + lifetime GROUP BY ALL
), grid AS (
    SELECT run_id, bus, period, sum(rent) / 2 AS half_rent
    FROM (SELECT *, unnest([bus0, bus1]) AS bus FROM priced_flows) GROUP BY ALL
)
SELECT run_id, bus, period, -coalesce(paid, 0) * coalesce(weight, 1) AS consumer_surplus_eur,
       (coalesce(margin, 0) - coalesce(capital, 0)) * coalesce(weight, 1) AS producer_surplus_eur,
       coalesce(half_rent, 0) * coalesce(weight, 1) AS congestion_rent_eur
FROM series LEFT JOIN run_periods USING (run_id, period)
LEFT JOIN consumers USING (run_id, bus, period) LEFT JOIN producers USING (run_id, bus, period)
LEFT JOIN investors USING (run_id, bus, period) LEFT JOIN grid USING (run_id, bus, period)
