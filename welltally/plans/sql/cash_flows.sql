-- uses: gold_monthly_kpis
SELECT pozo_id, mes, margen_usd,
       coalesce(margen_usd, 0)::DECIMAL(30, 2) - coalesce(capex_usd, 0)::DECIMAL(30, 2) AS flow
FROM gold_monthly_kpis
WHERE mes IS NOT NULL
