-- uses: bus_hours, run_links
SELECT *, if(link_mw = 0, 0, 1e8 * (import_twh + export_twh) / (link_mw * hours)) AS utilisation_pct
FROM (
    SELECT *, (
        SELECT coalesce(sum(capacity_mw), 0) FROM run_links l WHERE l.run_id = t.run_id AND t.bus IN (l.bus0, l.bus1)
    ) AS link_mw
    FROM (
        SELECT run_id, bus, period, count(*) AS hours, sum(interconnector_import) / 1e6 AS import_twh,
               -sum(interconnector_export) / 1e6 AS export_twh
        FROM bus_hours GROUP BY ALL
    ) t
)
