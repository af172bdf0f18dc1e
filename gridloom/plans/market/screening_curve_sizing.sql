-- uses: hourly_offers
WITH residuals AS (
    SELECT run_id, bus, period, timestep,
           greatest(max(demand_mw) - sum(if(carrier IN ('wind', 'solar'), offer_mw, 0)), 0) AS mw
    FROM hourly_offers WHERE kind = 'base' GROUP BY ALL
), levels AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, bus, period) AS n, n - row_number() OVER rising + 1 AS k,
           mw - lag(mw, 1, 0) OVER rising AS height
    FROM residuals WINDOW rising AS (PARTITION BY run_id, bus, period ORDER BY mw, timestep)
), choices AS (
    SELECT run_id, bus, period, asset, carrier, k, height, row_number() OVER (
        PARTITION BY run_id, bus, period, k ORDER BY n * capital_cost + 8760 * k * marginal_cost, capital_cost, asset
    ) = 1 AS chosen
    FROM levels JOIN optimal_capacities USING (run_id, bus)
    WHERE carrier = 'load_shedding' OR (carrier IN ('gas', 'gas_turbine_cc') AND build_year = period)
)
SELECT run_id, bus, period, asset, carrier, sum(if(chosen, height, 0)) AS size_mw,
       sum(if(chosen, height * k, 0)) AS energy_mwh
FROM choices GROUP BY ALL
