-- uses: gold_monthly_kpis, avg_lifting_cost_by_month
SELECT 'production' AS widget, pozo_id, mes, oil_bbl AS amount FROM gold_monthly_kpis
UNION ALL SELECT 'margin', pozo_id, mes, margen_usd FROM gold_monthly_kpis
UNION ALL SELECT 'lifting_cost', NULL, mes, avg_lifting_cost FROM avg_lifting_cost_by_month
