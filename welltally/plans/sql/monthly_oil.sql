-- uses: silver_production
SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes,
       round(sum(aceite_bbl::DECIMAL(18, 6)), 2)::DOUBLE AS oil_bbl
FROM silver_production
GROUP BY ALL
