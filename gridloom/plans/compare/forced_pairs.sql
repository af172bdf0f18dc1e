-- uses: run_parents, run_contents
SELECT r.run_id, r.parent_run_id, r.forced.extra_mw AS extra_mw, child.has_prices AND parent.has_prices AS priced
FROM run_parents r JOIN run_contents child ON child.run_id = r.run_id
JOIN run_contents parent ON parent.run_id = r.parent_run_id
WHERE r.kind = 'forced' AND child.has_capacities AND child.has_dispatch AND parent.has_capacities
    AND parent.has_dispatch
