-- uses: silver_production, silver_costs, monthly_prices
WITH produced AS (
    SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes, count(*) AS n
    FROM silver_production GROUP BY ALL
), spent AS (
    SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes, count(*) AS n
    FROM silver_costs WHERE pozo_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT pozo_id, unnest((
        SELECT generate_series(max(mes) - INTERVAL 18 MONTH, max(mes), INTERVAL 1 MONTH)
        FROM produced
    )) AS mes
    FROM (SELECT pozo_id FROM produced UNION SELECT pozo_id FROM spent)
)
SELECT pozo_id, mes, coalesce(produced.n, 0) AS production_days,
       coalesce(spent.n, 0) AS cost_days, precio_usd_bbl IS NOT NULL AS has_price
FROM grid
LEFT JOIN produced USING (pozo_id, mes)
LEFT JOIN spent USING (pozo_id, mes)
LEFT JOIN monthly_prices USING (mes)
