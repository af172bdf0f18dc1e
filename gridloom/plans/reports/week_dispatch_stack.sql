-- uses: bus_hours
WITH starts AS (
    SELECT run_id, bus, period,
           least(greatest(make_date(year(min(timestep)), 1, 15), min(timestep)::DATE), max(timestep)::DATE) AS first_day
    FROM bus_hours GROUP BY ALL
), week AS (
    SELECT * FROM bus_hours JOIN starts USING (run_id, bus, period) WHERE timestep >= first_day
    QUALIFY row_number() OVER (PARTITION BY run_id, bus, period ORDER BY timestep) <= 168
), kept AS (
    SELECT *, list_position([
        'gas_turbine_cc', 'gas', 'wind', 'solar', 'battery', 'interconnector_import', 'interconnector_export',
        'load_shedding'
    ], carrier) AS layer
    FROM (
        UNPIVOT week ON gas_turbine_cc, gas, wind, solar, battery, interconnector_import, interconnector_export,
        load_shedding
        INTO NAME carrier VALUE mw
    )
    QUALIFY carrier = 'load_shedding' OR max(abs(mw)) OVER (PARTITION BY run_id, bus, period, carrier) > 1e-6
)
SELECT run_id, bus, period, timestep, carrier, mw, coalesce(sum(mw) OVER (
    PARTITION BY run_id, bus, period, timestep, mw < 0 ORDER BY layer ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 0) AS base_mw, base_mw + mw AS top_mw
FROM kept
