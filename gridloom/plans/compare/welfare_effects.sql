-- uses: welfare_components, forced_pairs
WITH signed AS (
    SELECT p.run_id, p.parent_run_id, s.sign, w.* EXCLUDE (run_id)
    FROM forced_pairs p
    JOIN (SELECT run_id, unnest([1, -1]) AS sign, unnest([run_id, parent_run_id]) AS member FROM forced_pairs) s
        USING (run_id)
    JOIN welfare_components w ON w.run_id = s.member
    WHERE priced AND EXISTS (SELECT 1 FROM welfare_components b WHERE b.run_id = p.parent_run_id AND b.bus = w.bus)
), levels AS (
    SELECT *, 'detail' AS level FROM signed
    UNION ALL SELECT * REPLACE ('Total' AS bus), 'period' FROM signed
    UNION ALL SELECT * REPLACE (0 AS period), 'bus' FROM signed
    UNION ALL SELECT * REPLACE ('Total' AS bus, 0 AS period), 'all' FROM signed
)
SELECT run_id, level, bus, period, parent_run_id,
       sum(sign * consumer_surplus_eur) / 1e6 AS consumer_surplus_meur,
       sum(sign * producer_surplus_eur) / 1e6 AS producer_surplus_meur,
       sum(sign * congestion_rent_eur) / 1e6 AS congestion_rent_meur,
       consumer_surplus_meur + producer_surplus_meur + congestion_rent_meur AS sew_meur
FROM levels GROUP BY run_id, level, bus, period, parent_run_id
