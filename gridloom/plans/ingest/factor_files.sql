-- The delivered capacity-factor files and what their names say.
SELECT path, name.folder_year::SMALLINT AS target_year, name.zone AS zone,
       if(name.kind = 'SolarPV', 'solar', 'onshore_wind') AS technology, split_part(path, '/', -1) AS source_file
FROM (
    SELECT DISTINCT path, regexp_extract(
        path, '^cf/(\d{4})/CF_(Wind_Onshore|SolarPV)_(\d{4})_([^/]+?)_edition [^/]*\.csv$',
        ['folder_year', 'kind', 'file_year', 'zone']
    ) AS name
    FROM file_lines
)
WHERE name.kind <> '' AND name.folder_year = name.file_year
