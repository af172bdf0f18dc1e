-- uses: hourly_offers, run_regions, run_links
-- Two-region runs cleared at four link sizes, and as built with 1,000 MW more wind in the first region.
WITH links AS (
    SELECT run_id, sum(capacity_mw) AS mw FROM run_links JOIN model_runs USING (run_id)
    WHERE capacity_mw > 0 AND list_sort([bus0, bus1]) = list_sort([regions[1].bus, regions[2].bus])
    GROUP BY run_id
), offers AS (
    SELECT run_id, period, timestep, variant[1] AS link_pct, variant[2] AS extra_mw, at_a, asset, sheds, marginal_cost,
           demand_a, demand_b, coalesce(links.mw, 0) * variant[1] / 100 AS link_mw,
           greatest(p_nom_opt_mw + if(asset = bus_a || '_wind_2030', variant[2], 0), 0) * factor AS offer_mw
    FROM (
        SELECT *, unnest([[0, 0], [50, 0], [100, 0], [200, 0], [100, 1000]]) AS variant
        FROM (
            SELECT o.*, bus_order = 1 AS at_a, max(bus) FILTER (bus_order = 1) OVER hour AS bus_a,
                   max(demand_mw) FILTER (bus_order = 1) OVER hour AS demand_a,
                   max(demand_mw) FILTER (bus_order = 2) OVER hour AS demand_b
            FROM hourly_offers o JOIN run_regions USING (run_id, bus) WHERE buses = 2
            WINDOW hour AS (PARTITION BY run_id, period, timestep)
        ) WHERE demand_a + demand_b IS NOT NULL
    ) LEFT JOIN links USING (run_id)
), pooled AS (
    SELECT *, least(offer_mw, greatest(demand_a + demand_b - coalesce(sum(offer_mw) OVER (
        PARTITION BY run_id, period, timestep, link_pct, extra_mw ORDER BY marginal_cost, asset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0), 0)) AS pool_mw
    FROM offers
), flows AS (
    SELECT *, least(abs(implied), greatest(if(implied > 0, spare_a, spare_b), 0)) AS wanted,
           sign(implied) * least(wanted, link_mw) AS flow_mw, wanted - link_mw > 1e-6 AS congested
    FROM (
        SELECT *, sum(if(at_a, pool_mw, 0)) OVER hour - demand_a AS implied,
               sum(if(at_a AND NOT sheds, offer_mw, 0)) OVER hour - demand_a AS spare_a,
               sum(if(NOT at_a AND NOT sheds, offer_mw, 0)) OVER hour - demand_b AS spare_b,
               max(marginal_cost) FILTER (pool_mw > 1e-6) OVER hour AS pool_price
        FROM pooled WINDOW hour AS (PARTITION BY run_id, period, timestep, link_pct, extra_mw)
    )
), alone AS (
    SELECT *, least(offer_mw, greatest(if(at_a, demand_a + flow_mw, demand_b - flow_mw) - coalesce(sum(offer_mw) OVER (
        PARTITION BY run_id, period, timestep, link_pct, extra_mw, at_a ORDER BY marginal_cost, asset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0), 0)) AS mw
    FROM flows
)
SELECT run_id, period, timestep, link_pct, extra_mw, link_mw, flow_mw, congested,
       if(congested, max(marginal_cost) FILTER (at_a AND mw > 1e-6), pool_price) AS price_a,
       if(congested, max(marginal_cost) FILTER (NOT at_a AND mw > 1e-6), pool_price) AS price_b,
       sum(if(sheds AND at_a, mw, 0)) AS shed_a_mw, sum(if(sheds AND NOT at_a, mw, 0)) AS shed_b_mw,
       sum(mw * marginal_cost) AS cost_eur
FROM alone GROUP BY run_id, period, timestep, link_pct, extra_mw, link_mw, flow_mw, congested, pool_price
