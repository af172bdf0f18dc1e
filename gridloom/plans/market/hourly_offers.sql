-- uses: hours_in_any_weather
-- Every offer of every run under its own weather, dispatched at its bus alone.
SELECT *, least(offer_mw, greatest(demand_mw - coalesce(sum(offer_mw) OVER (
    PARTITION BY run_id, bus, period, timestep ORDER BY marginal_cost, asset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 0), 0)) AS dispatch_mw
FROM (
    SELECT h.*, r.kind, r.scenario, asset, carrier, capital_cost, marginal_cost, p_nom_opt_mw,
           carrier = 'load_shedding' AS sheds,
           CASE carrier WHEN 'wind' THEN wind_cf WHEN 'solar' THEN solar_cf ELSE 1 END AS factor,
           greatest(p_nom_opt_mw, 0) * factor AS offer_mw
    FROM hours_in_any_weather h
    JOIN model_runs r USING (run_id, weather_year)
    JOIN optimal_capacities c ON c.run_id = h.run_id AND c.bus = h.bus
    WHERE carrier = 'load_shedding'
        OR (carrier <> 'battery' AND build_year <= period AND period < build_year + lifetime)
)
