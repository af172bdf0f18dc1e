-- uses: priced_flows, run_links
SELECT f.run_id, link, period, count(rent) AS priced_hours, coalesce(sum(rent * weight), 0) AS rent_eur,
       count(*) FILTER (rent < -1e-6) AS adverse_hours,
       count(*) FILTER (abs(flow_bus0_to_bus1_mw) >= capacity_mw - 1e-6) AS full_hours
FROM priced_flows f LEFT JOIN run_links l ON l.run_id = f.run_id AND l.name = f.link
GROUP BY ALL
