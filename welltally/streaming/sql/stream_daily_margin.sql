-- uses: silver_production, silver_costs, monthly_prices
SELECT pozo_id, fecha, aceite_bbl, opex_usd, precio_usd_bbl,
       precio_usd_bbl * aceite_bbl - opex_usd AS margen_usd,
       greatest(p.landed_at, c.landed_at) AS complete_at
FROM silver_production p
JOIN silver_costs c USING (pozo_id, fecha)
LEFT JOIN monthly_prices ON mes = date_trunc('month', fecha)
