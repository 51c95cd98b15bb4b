-- uses: gold_monthly_kpis
SELECT 'bronze_production' AS table_name, 'bronze' AS quality,
       count(*) AS row_count, sum(aceite_bbl) AS measure_total
FROM typed_production WHERE pozo_id IS NOT NULL
UNION ALL SELECT 'bronze_costs', 'bronze', count(*), sum(opex_usd) FROM typed_costs
UNION ALL SELECT 'bronze_prices', 'bronze', count(*), sum(precio_usd_bbl) FROM typed_prices
UNION ALL SELECT 'silver_production', 'silver', count(*), sum(aceite_bbl) FROM silver_production
UNION ALL SELECT 'silver_costs', 'silver', count(*), sum(opex_usd) FROM silver_costs
UNION ALL SELECT 'silver_prices', 'silver', count(*), sum(precio_usd_bbl) FROM silver_prices
UNION ALL SELECT 'gold_monthly_kpis', 'gold', count(*), sum(margen_usd) FROM gold_monthly_kpis
