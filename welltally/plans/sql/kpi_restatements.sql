-- uses: silver_production, monthly_prices
WITH days AS (
    SELECT *, date_trunc('month', fecha)::TIMESTAMP AS mes,
           landed_at >= mes + INTERVAL 1 MONTH + INTERVAL 5 DAY AS late
    FROM silver_production
)
SELECT pozo_id, mes, count(*) FILTER (late) AS late_days,
       sum(aceite_bbl) FILTER (NOT late) AS oil_at_close_bbl,
       sum(aceite_bbl) FILTER (late) AS late_oil_bbl,
       late_oil_bbl * precio_usd_bbl AS late_revenue_usd
FROM days
LEFT JOIN monthly_prices USING (mes)
GROUP BY pozo_id, mes, precio_usd_bbl
HAVING late_days > 0
