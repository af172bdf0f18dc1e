SELECT run_id, unnest(period_weights, recursive := true) FROM model_runs
