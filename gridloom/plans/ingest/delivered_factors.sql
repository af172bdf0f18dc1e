-- uses: csv_fields, factor_files
WITH labels AS (
    SELECT path, position, field,
           CASE WHEN number = floor(number) AND number BETWEEN 1000 AND 9999 THEN number::SMALLINT END AS weather_year
    FROM csv_fields WHERE line_no = 10
), headers AS (
    SELECT path, max(position) FILTER (field = 'Date') AS date_at, max(position) FILTER (field = 'Hour') AS hour_at
    FROM labels GROUP BY path
    HAVING count(DISTINCT weather_year) = count(*) - 2
), cells AS (
    SELECT f.*, d.line_no, y.weather_year, try_cast(v.number AS FLOAT) AS capacity_factor,
           try_strptime(trim(d.field) || y.weather_year, '%d.%m.%Y')
               + to_hours(try_cast(t.number AS INT) - 1) AS timestep
    FROM factor_files f
    JOIN headers h USING (path)
    JOIN labels y ON y.path = f.path AND y.weather_year IS NOT NULL
    JOIN csv_fields d ON d.path = f.path AND d.position = h.date_at AND d.line_no > 10
    JOIN csv_fields t ON t.path = f.path AND t.position = h.hour_at AND t.line_no = d.line_no
    LEFT JOIN csv_fields v ON v.path = f.path AND v.position = y.position AND v.line_no = d.line_no
    WHERE t.number = floor(t.number)
)
SELECT * FROM cells WHERE timestep IS NOT NULL
