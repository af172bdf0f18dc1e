-- uses: hourly_offers
SELECT run_id, bus, period, timestep, asset, carrier, offer_mw, dispatch_mw FROM hourly_offers
