-- uses: silver_production
SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes, count(*) AS n_days,
       sum(aceite_bbl) AS oil_bbl, sum(gas_m3) AS gas_m3, sum(agua_bbl) AS agua_bbl
FROM silver_production
GROUP BY ALL
