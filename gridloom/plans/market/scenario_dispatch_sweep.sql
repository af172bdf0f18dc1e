-- uses: model_inputs_build, run_contents
WITH fleets AS (
    SELECT scenario, first(run_id ORDER BY run_at DESC, run_id DESC) AS fleet_run_id
    FROM run_contents WHERE kind = 'base' AND has_capacities GROUP BY scenario
), offers AS (
    SELECT i.scenario, i.weather_year, period, i.bus, fleet_run_id, timestep, greatest(demand_mw, 0) AS demand,
           asset, carrier, marginal_cost,
           greatest(p_nom_opt_mw, 0) * least(1, greatest(0, coalesce(
               CASE carrier WHEN 'wind' THEN wind_cf WHEN 'solar' THEN solar_cf ELSE 1 END, 0
           ))) AS offer
    FROM model_inputs_build i JOIN fleets USING (scenario)
    JOIN optimal_capacities c ON c.run_id = fleet_run_id AND c.bus = i.bus
    WHERE carrier = 'load_shedding'
        OR (carrier <> 'battery' AND build_year <= period AND period < build_year + lifetime)
), hours AS (
    SELECT scenario, weather_year, period, bus, fleet_run_id, timestep, demand,
           sum(if(carrier = 'load_shedding', mw, 0)) AS shed, sum(mw * marginal_cost) AS cost,
           coalesce(max(marginal_cost) FILTER (mw > 1e-6), min(marginal_cost) FILTER (offer > 1e-6)) AS price
    FROM (
        SELECT *, least(offer, greatest(demand - coalesce(sum(offer) OVER (
            PARTITION BY scenario, weather_year, period, bus, timestep ORDER BY marginal_cost, asset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0), 0)) AS mw
        FROM offers
    ) GROUP BY ALL
)
SELECT scenario, weather_year, period, bus, fleet_run_id, count(*) AS hours, sum(demand) AS demand_mwh,
       sum(shed) AS shed_mwh, count(*) FILTER (shed > 1e-6) AS lole_hours, sum(cost) AS variable_cost_eur,
       avg(price) AS mean_price
FROM hours GROUP BY ALL
