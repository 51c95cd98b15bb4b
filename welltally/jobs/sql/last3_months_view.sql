-- uses: gold_monthly_kpis
SELECT pozo_id, mes, oil_bbl, margen_usd, lifting_cost_usd_bbl, gor, rentabilidad_pct,
       (row_number() OVER (PARTITION BY pozo_id ORDER BY mes DESC NULLS LAST))::INTEGER AS rn
FROM gold_monthly_kpis
QUALIFY rn <= 3
