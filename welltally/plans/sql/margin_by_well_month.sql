-- uses: gold_monthly_kpis
SELECT mes, pozo_id, margen_usd FROM gold_monthly_kpis ORDER BY mes NULLS FIRST, pozo_id
