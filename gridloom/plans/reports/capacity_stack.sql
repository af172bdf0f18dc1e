-- uses: active_capacity
SELECT run_id, bus, period, carrier, active_mw,
       sum(active_mw) OVER upwards - active_mw AS base_mw,
       sum(active_mw) OVER upwards AS top_mw,
       coalesce(100 * active_mw / nullif(sum(active_mw) OVER (PARTITION BY run_id, bus, period), 0), 0) AS share_pct
FROM active_capacity
WINDOW upwards AS (
    PARTITION BY run_id, bus, period
    ORDER BY list_position(['wind', 'solar', 'gas', 'gas_turbine_cc', 'battery'], carrier) NULLS LAST, carrier
)
