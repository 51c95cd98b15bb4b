-- uses: silver_production, monthly_prices
WITH floored AS (
    SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes,
           sum(if(s.aceite_bbl < 0, 0, s.aceite_bbl)) AS oil_bbl,
           sum(if(s.gas_m3 < 0, 0, s.gas_m3)) AS gas_m3,
           sum(if(s.agua_bbl < 0, 0, s.agua_bbl)) AS agua_bbl,
           count(*) FILTER (s.aceite_bbl < 0 OR s.gas_m3 < 0 OR s.agua_bbl < 0) AS floored_days
    FROM silver_production s
    WHERE fecha IS NOT NULL
    GROUP BY ALL
)
SELECT floored.*, price AS precio_usd_bbl, price * oil_bbl AS ingreso_usd
FROM floored
LEFT JOIN (SELECT mes, if(precio_usd_bbl < 40, 40, precio_usd_bbl) AS price FROM monthly_prices)
USING (mes)
