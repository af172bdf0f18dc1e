-- uses: hours_in_any_weather, run_series, case_years
WITH fleets AS (
    SELECT s.run_id, s.bus, s.period, y.weather_year,
           s.bus || '_dispatch_fixed_' || s.period
               || '_from_' || s.scenario || '_' || s.bus || '_weather_' || s.weather_year
               AS island_scenario,
           sum(if(carrier = 'battery', greatest(p_nom_opt_mw, 0), 0)) AS idle_battery_mw
    FROM run_series s JOIN case_years y USING (scenario)
    JOIN optimal_capacities c ON c.run_id = s.run_id AND c.bus = s.bus AND c.build_year = s.period
    WHERE kind = 'base' AND buses > 1 AND carrier <> 'load_shedding'
    GROUP BY ALL
), offers AS (
    SELECT f.*, timestep, demand_mw, asset, carrier, marginal_cost,
           greatest(p_nom_opt_mw, 0) * CASE carrier WHEN 'wind' THEN wind_cf WHEN 'solar' THEN solar_cf
               ELSE 1 END AS offer
    FROM fleets f JOIN hours_in_any_weather USING (run_id, bus, period, weather_year)
    LEFT JOIN optimal_capacities c ON c.run_id = f.run_id AND c.bus = f.bus
        AND (carrier = 'load_shedding' OR (carrier <> 'battery' AND build_year = f.period AND lifetime > 0))
), hours AS (
    SELECT run_id, bus, period, weather_year, island_scenario, idle_battery_mw, timestep,
           sum(if(carrier = 'load_shedding', mw, 0)) AS shed, coalesce(sum(mw * marginal_cost), 0) AS cost,
           coalesce(max(marginal_cost) FILTER (mw > 1e-6), min(marginal_cost) FILTER (offer > 1e-6)) AS price
    FROM (
        SELECT *, least(offer, greatest(demand_mw - coalesce(sum(offer) OVER (
            PARTITION BY run_id, bus, period, weather_year, timestep ORDER BY marginal_cost, asset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0), 0)) AS mw
        FROM offers
    ) GROUP BY ALL
)
SELECT run_id, bus, period, weather_year, island_scenario, count(*) AS hours,
       count(*) FILTER (shed > 1e-6) AS lole_hours,
       sum(shed) AS eens_mwh, sum(cost) AS variable_cost_eur, avg(price) AS mean_price, idle_battery_mw
FROM hours GROUP BY ALL
