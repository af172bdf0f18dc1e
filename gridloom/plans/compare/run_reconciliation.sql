-- uses: run_contents, system_cost
WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY scenario, weather_year ORDER BY run_at, run_id) AS previous_run_id
    FROM run_contents WHERE has_capacities AND has_dispatch QUALIFY previous_run_id IS NOT NULL
), members AS (
    SELECT run_id AS pair, unnest([run_id, previous_run_id]) AS member, unnest([1, -1]) AS sign FROM pairs
), capacity AS (
    SELECT pair, max(abs(mw)) AS max_capacity_diff_mw
    FROM (SELECT pair, asset, sum(sign * p_nom_opt_mw) AS mw FROM members JOIN optimal_capacities ON run_id = member
        GROUP BY ALL)
    GROUP BY pair
), dispatch AS (
    SELECT pair, max(abs(mw)) AS max_dispatch_diff_mw, sum(if(carrier = 'load_shedding', mw, 0)) AS shed_diff_mwh
    FROM (
        SELECT pair, period, timestep, carrier, sum(sign * coalesce(dispatch_mw, 0)) AS mw
        FROM members JOIN hourly_dispatch ON run_id = member GROUP BY ALL
    ) GROUP BY pair
), price AS (
    SELECT pairs.run_id AS pair, max(abs(a.price_eur_per_mwh - b.price_eur_per_mwh)) AS max_price_diff
    FROM pairs JOIN hourly_prices a USING (run_id)
    JOIN hourly_prices b ON b.run_id = previous_run_id AND b.bus = a.bus AND b.period = a.period
        AND b.timestep = a.timestep
    GROUP BY ALL
), cost AS (
    SELECT pair, sum(sign * total_eur) AS cost_diff_eur FROM members JOIN system_cost ON run_id = member GROUP BY pair
)
SELECT run_id, previous_run_id, max_capacity_diff_mw, max_dispatch_diff_mw, max_price_diff, shed_diff_mwh,
       cost_diff_eur,
       max_capacity_diff_mw <= 1e-6 AND max_dispatch_diff_mw <= 1e-6 AND coalesce(max_price_diff, 0) <= 1e-6 AS agrees
FROM pairs JOIN capacity ON pair = run_id JOIN dispatch USING (pair) JOIN cost USING (pair) LEFT JOIN price USING (pair)
