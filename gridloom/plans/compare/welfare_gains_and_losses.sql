-- uses: welfare_effects
SELECT run_id, period, bus, component, meur,
       coalesce(sum(meur) OVER (side ORDER BY bus, layer ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS base_meur,
       base_meur + meur AS top_meur, sum(meur) OVER side AS side_meur
FROM (
    SELECT *, unnest([1, 2, 3]) AS layer,
           unnest(['consumer_surplus', 'producer_surplus', 'congestion_rent']) AS component,
           unnest([consumer_surplus_meur, producer_surplus_meur, congestion_rent_meur]) AS meur
    FROM welfare_effects WHERE level = 'detail'
)
WINDOW side AS (PARTITION BY run_id, period, meur < -1e-6)
