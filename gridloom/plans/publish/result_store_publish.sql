-- uses: run_contents
SELECT *, (SELECT count(*) FROM optimal_capacities t WHERE t.run_id = r.run_id) AS capacity_rows,
       (SELECT count(*) FROM hourly_dispatch t WHERE t.run_id = r.run_id) AS dispatch_rows,
       (SELECT count(*) FROM hourly_prices t WHERE t.run_id = r.run_id) AS price_rows,
       (SELECT count(*) FROM hourly_flows t WHERE t.run_id = r.run_id) AS flow_rows,
       (SELECT coalesce(sum(dispatch_mw), 0) FROM hourly_dispatch t WHERE t.run_id = r.run_id) AS dispatch_mwh
FROM (
    SELECT scenario, weather_year, first(run_id ORDER BY run_at DESC, run_id DESC) AS run_id,
           count(*) - 1 AS replaced_runs
    FROM run_contents WHERE complete GROUP BY ALL
) r
