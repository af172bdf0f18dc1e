-- uses: run_parents
-- The two series of each outage pair in which both have dispatch.
SELECT * FROM (
    SELECT r.run_id AS fixed_run_id, r.parent_run_id, r.fixed_fleet.period AS period,
           unnest(['islanded', 'linked']) AS side,
           unnest([r.run_id, p.run_id]) AS run_id, unnest(['electricity', r.fixed_fleet.source_region]) AS bus
    FROM run_parents r JOIN model_runs p ON p.run_id = r.parent_run_id AND p.weather_year = r.weather_year
    WHERE r.kind = 'fixed'
) SEMI JOIN hourly_dispatch USING (run_id, bus, period)
QUALIFY count(*) OVER (PARTITION BY fixed_run_id) = 2
