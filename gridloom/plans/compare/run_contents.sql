-- Each run with the result tables in which it has rows.
SELECT *, has_capacities AND has_dispatch AND has_prices AS complete
FROM (
    SELECT *, run_id IN (SELECT run_id FROM optimal_capacities) AS has_capacities,
           run_id IN (SELECT run_id FROM hourly_dispatch) AS has_dispatch,
           run_id IN (SELECT run_id FROM hourly_prices) AS has_prices
    FROM model_runs
)
