-- uses: gold_monthly_kpis
SELECT pozo_id, mes, gor, rentabilidad_pct, oil_bbl, opex_usd, precio_usd_bbl
FROM gold_monthly_kpis
ORDER BY pozo_id, mes NULLS FIRST
