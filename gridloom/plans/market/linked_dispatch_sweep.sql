-- uses: model_inputs_build, run_contents
WITH pairs AS (
    SELECT scenario, fleet_run_id, regions[1].bus AS bus_a, coalesce(list_sum([
        link.capacity_mw FOR link IN interconnectors
        IF link.capacity_mw > 0 AND list_sort([link.bus0, link.bus1]) = list_sort([regions[1].bus, regions[2].bus])
    ]), 0) AS link_mw
    FROM model_cases JOIN (
        SELECT scenario, first(run_id ORDER BY run_at DESC, run_id DESC) AS fleet_run_id
        FROM run_contents WHERE kind = 'base' AND has_capacities GROUP BY scenario
    ) USING (scenario)
    WHERE len(regions) = 2
), offers AS (
    SELECT i.scenario, i.weather_year, period, timestep, i.bus, fleet_run_id, link_mw, i.bus = bus_a AS at_a,
           greatest(demand_mw, 0) AS demand, asset, carrier = 'load_shedding' AS sheds, marginal_cost,
           greatest(p_nom_opt_mw, 0) * least(1, greatest(0, coalesce(
               CASE carrier WHEN 'wind' THEN wind_cf WHEN 'solar' THEN solar_cf ELSE 1 END, 0
           ))) AS offer
    FROM model_inputs_build i JOIN pairs USING (scenario)
    JOIN optimal_capacities c ON c.run_id = fleet_run_id AND c.bus = i.bus
    WHERE sheds OR (carrier <> 'battery' AND build_year <= period AND period < build_year + lifetime)
), stacked AS (
    SELECT *, max(demand) FILTER (at_a) OVER hour AS demand_a, max(demand) FILTER (NOT at_a) OVER hour AS demand_b,
           coalesce(sum(offer) FILTER (at_a) OVER cheaper, 0) AS before_a,
           coalesce(sum(offer) FILTER (NOT at_a) OVER cheaper, 0) AS before_b
    FROM offers
    WINDOW hour AS (PARTITION BY scenario, weather_year, period, timestep),
           cheaper AS (hour ORDER BY marginal_cost, asset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), pooled AS (
    SELECT *, sum(if(at_a, pool_mw, 0)) OVER hour - demand_a AS implied,
           sum(if(at_a AND NOT sheds, offer, 0)) OVER hour - demand_a AS spare_a,
           sum(if(NOT at_a AND NOT sheds, offer, 0)) OVER hour - demand_b AS spare_b,
           max(marginal_cost) FILTER (pool_mw > 1e-6) OVER hour AS pool_price
    FROM (
        SELECT *, least(offer, greatest(demand_a + demand_b - before_a - before_b, 0)) AS pool_mw
        FROM stacked WHERE demand_a + demand_b IS NOT NULL
    ) WINDOW hour AS (PARTITION BY scenario, weather_year, period, timestep)
), hours AS (
    SELECT scenario, weather_year, period, bus, fleet_run_id, timestep, demand, outward, congested, pool_price,
           max(marginal_cost) FILTER (mw > 1e-6) AS own_price, sum(if(sheds, mw, 0)) AS shed,
           sum(mw * marginal_cost) AS cost
    FROM (
        SELECT *, least(abs(implied), greatest(if(implied > 0, spare_a, spare_b), 0)) AS wanted,
               if(at_a, 1, -1) * sign(implied) * least(wanted, link_mw) AS outward,
               wanted - link_mw > 1e-6 AS congested,
               least(offer, greatest(demand + outward - if(at_a, before_a, before_b), 0)) AS mw
        FROM pooled
    ) GROUP BY ALL
)
SELECT scenario, weather_year, period, bus, fleet_run_id, count(*) AS hours, sum(demand) AS demand_mwh,
       sum(greatest(-outward, 0)) AS import_mwh, sum(greatest(outward, 0)) AS export_mwh,
       count(*) FILTER (congested) AS congested_hours, sum(shed) AS shed_mwh,
       count(*) FILTER (shed > 1e-6) AS lole_hours, sum(cost) AS variable_cost_eur,
       avg(if(congested, own_price, pool_price)) AS mean_price
FROM hours GROUP BY ALL
