-- uses: run_parents
WITH RECURSIVE nodes AS (
    SELECT run_id, parent_run_id, kind,
           row_number() OVER (PARTITION BY scenario, weather_year ORDER BY run_at DESC, run_id DESC) > 1 AS superseded
    FROM run_parents
), descent AS (
    SELECT run_id, superseded, run_id AS root_run_id, 0 AS depth, false AS stale, kind <> 'base' AS orphan
    FROM nodes WHERE parent_run_id IS NULL
    UNION ALL
    SELECT child.run_id, child.superseded, root_run_id, depth + 1, stale OR parent.superseded, orphan
    FROM nodes child JOIN descent parent ON parent.run_id = child.parent_run_id
)
SELECT run_id, parent_run_id, root_run_id, depth, stale, orphan FROM nodes LEFT JOIN descent USING (run_id)
