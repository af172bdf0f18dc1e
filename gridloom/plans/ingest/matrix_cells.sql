-- uses: bundle_fields
WITH hours AS (
    SELECT folder, file, line_no,
           try_cast(max(number) FILTER (name = 'period' AND number = floor(number)) AS INT) AS period,
           try_strptime(max(field) FILTER (name = 'timestep' AND length(field) = 19), '%Y-%m-%d %H:%M:%S') AS timestep
    FROM bundle_fields GROUP BY ALL
)
SELECT folder, file, period, timestep, name, number AS value
FROM bundle_fields JOIN hours USING (folder, file, line_no)
WHERE period IS NOT NULL AND timestep IS NOT NULL AND name NOT IN ('period', 'timestep')
