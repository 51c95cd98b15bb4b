-- uses: gold_monthly_kpis
SELECT mes, avg(lifting_cost_usd_bbl) AS avg_lifting_cost
FROM gold_monthly_kpis
GROUP BY mes
ORDER BY mes NULLS FIRST
