-- uses: hourly_offers, case_limits
WITH scaled AS (
    SELECT *, 50 + 50 * (candidate // 9) AS wind_pct, 50 + 50 * (candidate // 3 % 3) AS solar_pct,
           50 + 50 * (candidate % 3) AS gas_pct,
           CASE WHEN carrier = 'wind' THEN wind_pct WHEN carrier = 'solar' THEN solar_pct
                WHEN carrier IN ('gas', 'gas_turbine_cc') THEN gas_pct ELSE 100 END / 100 AS scale,
           greatest(p_nom_opt_mw, 0) * scale AS size_mw
    FROM (
        SELECT o.*, limit_mw, unnest(range(27))::INT AS candidate
        FROM hourly_offers o
        LEFT JOIN case_limits l ON l.scenario = o.scenario
            AND l.technology = if(carrier = 'gas', 'gas_turbine', carrier)
        WHERE kind = 'base'
    )
), scored AS (
    SELECT run_id, bus, period, wind_pct, solar_pct, gas_pct,
           (sum(if(sheds, 0, size_mw * capital_cost)) + 8760 * sum(mw * marginal_cost)) / count(DISTINCT timestep)
               AS annual_cost_eur,
           sum(if(sheds, mw, 0)) AS shed_mwh
    FROM (
        SELECT *, least(size_mw * factor, greatest(demand_mw - coalesce(sum(size_mw * factor) OVER (
            PARTITION BY run_id, bus, period, timestep, candidate ORDER BY marginal_cost, asset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0), 0)) AS mw
        FROM scaled
    )
    GROUP BY ALL HAVING count(*) FILTER (scale > 1 AND size_mw > limit_mw) = 0
)
SELECT * EXCLUDE (least_eur)
FROM (
    SELECT *, count(*) OVER series AS candidates, min(annual_cost_eur) OVER series AS least_eur
    FROM scored WINDOW series AS (PARTITION BY run_id, bus, period)
)
WHERE annual_cost_eur <= least_eur + 1e-9 * abs(least_eur)
QUALIFY row_number() OVER (PARTITION BY run_id, bus, period ORDER BY wind_pct, solar_pct, gas_pct) = 1
