SELECT run_id, unnest(interconnectors, recursive := true) FROM model_runs
