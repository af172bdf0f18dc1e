-- uses: bus_hours
SELECT *,
       coalesce(100 * energy_twh / nullif(sum(energy_twh) OVER (PARTITION BY run_id, bus, period), 0), 0) AS share_pct
FROM (
    SELECT run_id, bus, period, carrier, sum(greatest(mw, 0)) / 1e6 AS energy_twh
    FROM (UNPIVOT bus_hours ON wind, solar, gas, gas_turbine_cc, battery, load_shedding INTO NAME carrier VALUE mw)
    GROUP BY ALL
)
