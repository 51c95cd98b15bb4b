-- uses: gold_monthly_kpis
SELECT mes, sum(oil_bbl) AS total_oil_bbl, sum(opex_usd) AS total_opex,
       sum(margen_usd) AS total_margen
FROM gold_monthly_kpis
GROUP BY mes
ORDER BY mes NULLS FIRST
