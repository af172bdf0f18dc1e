-- uses: case_periods
SELECT scenario, period, make_timestamp(period, 1, 1, 0, 0, 0) + to_hours(hour) AS timestep,
       (900 + 180 * sin(2 * pi() * d) + 70 * cos(2 * pi() * y))::FLOAT AS demand_mw,
       least(greatest(0.45 + 0.18 * sin(2 * pi() * (y + 0.15)), 0), 1)::FLOAT AS wind_cf,
       least(greatest(sin(pi() * d), 0) * (0.55 + 0.15 * sin(2 * pi() * y)), 1)::FLOAT AS solar_cf
FROM (
    SELECT *, 8760 * earlier + hour AS k, k % 24 / 24 AS d, k % 8760 / 8760 AS y
    FROM (
        SELECT *, unnest(range(8760)) AS hour
        FROM (SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY period) - 1 AS earlier FROM case_periods)
    )
)
