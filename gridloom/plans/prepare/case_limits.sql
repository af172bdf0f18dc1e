SELECT scenario, unnest(capacity_limits, recursive := true) FROM model_cases
