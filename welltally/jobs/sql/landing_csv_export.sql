-- uses: silver_production, silver_costs, silver_prices
SELECT feed, pozo_id, fecha::VARCHAR AS fecha, aceite_bbl, gas_m3, agua_bbl,
       opex_usd, capex_usd, precio_usd_bbl
FROM (
    SELECT 'production' AS feed, * FROM silver_production
    UNION ALL BY NAME SELECT 'costs' AS feed, * FROM silver_costs
    UNION ALL BY NAME SELECT 'prices' AS feed, * FROM silver_prices
)
