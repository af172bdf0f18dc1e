-- uses: hourly_offers
SELECT run_id, bus, period, timestep, demand_mw, marginal.cost AS price, marginal.asset AS marginal_asset, reserve_mw
FROM (
    SELECT run_id, bus, period, timestep, demand_mw, sum(if(sheds, 0, offer_mw)) - demand_mw AS reserve_mw,
           coalesce(max({'cost': marginal_cost, 'asset': asset}) FILTER (dispatch_mw > 1e-6),
                    min({'cost': marginal_cost, 'asset': asset}) FILTER (offer_mw > 1e-6)) AS marginal
    FROM hourly_offers GROUP BY run_id, bus, period, timestep, demand_mw
)
