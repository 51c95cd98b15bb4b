-- uses: gold_monthly_kpis
WITH losses AS (
    SELECT *, (lag(mes) OVER (PARTITION BY pozo_id ORDER BY mes)
               IS DISTINCT FROM mes - INTERVAL 1 MONTH)::INTEGER AS opens
    FROM gold_monthly_kpis
    WHERE mes IS NOT NULL AND margen_usd < 0
)
SELECT pozo_id, min(mes) AS first_mes, max(mes) AS last_mes, count(*) AS n_months,
       sum(margen_usd) AS total_margen_usd,
       max(mes) = (SELECT max(mes) FROM gold_monthly_kpis) AS ongoing
FROM (SELECT *, sum(opens) OVER (PARTITION BY pozo_id ORDER BY mes) AS streak FROM losses)
GROUP BY pozo_id, streak
