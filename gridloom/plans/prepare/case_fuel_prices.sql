SELECT scenario, entry.period, entry.price AS stated_price,
       CASE WHEN gas_dkk_per_gj IS NOT NULL THEN entry.price * 3.6 / nullif(coalesce(eurdkk, 1), 0)
            WHEN gas_dkk_per_mwh IS NOT NULL THEN entry.price / nullif(coalesce(eurdkk, 1), 0)
            ELSE entry.price END AS eur_per_mwh
FROM (SELECT *, unnest(coalesce(gas_dkk_per_gj, gas_dkk_per_mwh, gas_eur_per_mwh)) AS entry FROM model_cases)
