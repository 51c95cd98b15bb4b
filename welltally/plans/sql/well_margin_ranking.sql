-- uses: gold_monthly_kpis
SELECT pozo_id, sum(margen_usd) AS margen_acum
FROM gold_monthly_kpis
GROUP BY pozo_id
ORDER BY margen_acum DESC NULLS LAST, pozo_id
