-- uses: case_regions, network_assets_build
WITH sources AS (
    SELECT run_id, scenario, weather_year, 0 AS region_no, NULL AS region,
           flatten([r.demand_zones FOR r IN regions]) AS zones
    FROM model_runs
    UNION ALL
    SELECT run_id, scenario, weather_year, generate_subscripts(regions, 1), unnest(regions).bus,
           unnest(regions).demand_zones
    FROM model_runs WHERE len(regions) > 1
), pairs AS (
    SELECT DISTINCT s.* EXCLUDE (zones), t.scenario AS target_scenario
    FROM sources s JOIN case_regions t ON list_has_any(s.zones, t.demand_zones)
), fleets AS (
    SELECT p.*, c.build_year AS period, n.bus, n.carrier, n.marginal_cost, greatest(c.p_nom_opt_mw, 0) AS mw
    FROM pairs p
    JOIN optimal_capacities c ON c.run_id = p.run_id AND c.bus = coalesce(p.region, c.bus)
    LEFT JOIN network_assets_build n ON n.scenario = target_scenario AND n.build_year = c.build_year
        AND n.asset = if(starts_with(c.asset, region || '_'), c.asset[length(region) + 2:], c.asset)
    WHERE c.carrier <> 'load_shedding'
), with_shedding AS (
    SELECT * FROM fleets
    UNION ALL
    SELECT DISTINCT f.* REPLACE (n.bus AS bus, n.carrier AS carrier, n.marginal_cost AS marginal_cost, p_nom_max AS mw)
    FROM fleets f JOIN network_assets_build n ON n.scenario = target_scenario AND n.carrier = 'load_shedding'
)
SELECT run_id, region_no, target_scenario, period, bus, carrier, marginal_cost, mw,
       concat_ws('_', target_scenario, 'dispatch_fixed', period, 'from', scenario, region, 'weather', weather_year)
           AS fixed_scenario
FROM with_shedding
QUALIFY bool_and(marginal_cost + mw IS NOT NULL) OVER (PARTITION BY run_id, region_no, target_scenario, period)
