-- uses: gold_monthly_kpis
WITH neighbours AS (
    SELECT k.pozo_id, k.mes, date_diff('month', n.mes, k.mes) AS back,
           n.oil_bbl, n.lifting_cost_usd_bbl, n.gor, n.margen_usd
    FROM gold_monthly_kpis k
    JOIN gold_monthly_kpis n ON n.pozo_id = k.pozo_id
     AND n.mes BETWEEN k.mes - INTERVAL 5 MONTH AND k.mes + INTERVAL 1 MONTH
)
SELECT pozo_id, mes,
       max(oil_bbl) FILTER (back = 1) AS oil_bbl_lag1,
       max(oil_bbl) FILTER (back = 2) AS oil_bbl_lag2,
       max(oil_bbl) FILTER (back = 3) AS oil_bbl_lag3,
       avg(oil_bbl) FILTER (back BETWEEN 0 AND 2) AS oil_bbl_ma3,
       avg(oil_bbl) FILTER (back BETWEEN 0 AND 5) AS oil_bbl_ma6,
       stddev_samp(oil_bbl) FILTER (back BETWEEN 0 AND 2) AS oil_bbl_std3,
       avg(lifting_cost_usd_bbl) FILTER (back BETWEEN 0 AND 2) AS lifting_ma3,
       avg(gor) FILTER (back BETWEEN 0 AND 2) AS gor_ma3,
       max(margen_usd) FILTER (back = -1) AS margen_next,
       CASE WHEN margen_next < 0 THEN 1 ELSE 0 END AS label_riesgo,
       max(oil_bbl) FILTER (back = -1) AS oil_bbl_next
FROM neighbours
GROUP BY pozo_id, mes
