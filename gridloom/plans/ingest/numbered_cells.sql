-- Every distinct sheet cell, with the number and the year that it holds, if any.
SELECT *, CASE WHEN isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
       CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS whole,
       CASE WHEN whole BETWEEN 1000 AND 9999 THEN whole::SMALLINT END AS year
FROM (SELECT DISTINCT * FROM sheet_cells)
