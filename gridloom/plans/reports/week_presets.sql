-- uses: numbered_hours
WITH worst AS (
    SELECT run_id, bus, period, round(sum(i * load_shedding) / sum(load_shedding), 9) AS centre
    FROM numbered_hours WHERE load_shedding > 1e-6 GROUP BY run_id, bus, period, stretch
    QUALIFY row_number() OVER (PARTITION BY run_id, bus, period ORDER BY sum(load_shedding) DESC, min(i)) = 1
), series AS (
    SELECT run_id, bus, period, count(*) AS n,
           min(i) FILTER (timestep >= make_date(first_year, 1, 15)) AS winter,
           min(i) FILTER (timestep >= make_date(first_year, 7, 15)) AS summer
    FROM (SELECT *, year(min(timestep) OVER (PARTITION BY run_id, bus, period)) AS first_year FROM numbered_hours)
    GROUP BY ALL
), starts AS (
    SELECT run_id, bus, period, preset, greatest(least(wanted, n - 168), 0) AS first_i
    FROM (
        SELECT *, unnest(['winter', 'summer', 'shed']) AS preset,
               unnest([coalesce(winter, n - 168), coalesce(summer, n - 168), coalesce(round_even(centre - 83.5, 0), 0)])
                   AS wanted
        FROM series LEFT JOIN worst USING (run_id, bus, period)
    )
)
SELECT run_id, bus, period, preset, timestep,
       min(timestep::DATE) OVER week || ' to ' || max(timestep::DATE) OVER week AS label, demand, load_shedding, price
FROM numbered_hours JOIN starts USING (run_id, bus, period)
WHERE i >= first_i AND i < first_i + 168
WINDOW week AS (PARTITION BY run_id, bus, period, preset)
