-- uses: run_contents, run_links, bus_hours
WITH run_hours AS (SELECT DISTINCT run_id, period, timestep FROM hourly_dispatch)
SELECT run_id, complete,
       (SELECT count(*) FROM run_hours h WHERE h.run_id = r.run_id) AS hours,
       (SELECT count(*) FROM hourly_dispatch d WHERE d.run_id = r.run_id AND dispatch_mw IS NULL) AS null_dispatch_rows,
       (
           SELECT count(*) FROM hourly_dispatch d LEFT JOIN optimal_capacities c USING (run_id, asset)
           WHERE d.run_id = r.run_id AND abs(dispatch_mw) > 1e-6 + if(
               c.carrier = 'load_shedding' OR (c.build_year <= period AND period < c.build_year + c.lifetime),
               greatest(p_nom_opt_mw, 0), 0
           )
       ) AS over_capacity_rows,
       (SELECT count(*) FROM bus_hours b WHERE b.run_id = r.run_id AND price IS NULL) AS unpriced_bus_hours,
       (
           SELECT count(*) FROM run_hours h JOIN (SELECT run_id, name AS link FROM run_links) USING (run_id)
           LEFT JOIN hourly_flows USING (run_id, link, period, timestep)
           WHERE h.run_id = r.run_id AND flow_bus0_to_bus1_mw IS NULL
       ) AS missing_link_hours
FROM run_contents r
