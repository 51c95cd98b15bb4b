-- uses: silver_prices
SELECT date_trunc('month', fecha)::TIMESTAMP AS mes, precio_usd_bbl
FROM silver_prices
WHERE fecha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_trunc('month', fecha) ORDER BY fecha) = 1
