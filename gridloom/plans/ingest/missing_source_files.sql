-- uses: factor_files
WITH wanted AS (
    SELECT zone, count(DISTINCT scenario) AS cases
    FROM (
        SELECT scenario, unnest(regions).capacity_factor_zone AS zone FROM model_cases
        UNION ALL SELECT scenario, capacity_factor_zone FROM model_cases WHERE regions IS NULL
        UNION ALL SELECT NULL, zone FROM factor_files
    )
    WHERE zone IS NOT NULL GROUP BY zone
), expected AS (
    SELECT *, unnest(['onshore_wind', 'solar']) AS technology
    FROM (SELECT *, unnest([2030, 2040])::SMALLINT AS target_year FROM wanted)
)
SELECT zone, target_year, technology, coalesce(s.stored, false) AS stored, cases
FROM expected
ANTI JOIN factor_files USING (zone, target_year, technology)
LEFT JOIN (SELECT DISTINCT zone, target_year, technology, true AS stored FROM capacity_factors) s
    USING (zone, target_year, technology)
