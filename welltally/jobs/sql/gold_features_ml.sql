-- uses: gold_monthly_kpis
SELECT *,
       lag(oil_bbl, 1) OVER well AS oil_bbl_lag1,
       lag(oil_bbl, 2) OVER well AS oil_bbl_lag2,
       lag(oil_bbl, 3) OVER well AS oil_bbl_lag3,
       avg(oil_bbl) OVER (well ROWS 2 PRECEDING) AS oil_bbl_ma3,
       avg(oil_bbl) OVER (well ROWS 5 PRECEDING) AS oil_bbl_ma6,
       stddev_samp(oil_bbl) OVER (well ROWS 2 PRECEDING) AS oil_bbl_std3,
       avg(lifting_cost_usd_bbl) OVER (well ROWS 2 PRECEDING) AS lifting_ma3,
       avg(gor) OVER (well ROWS 2 PRECEDING) AS gor_ma3,
       lead(margen_usd) OVER well AS margen_next,
       CASE WHEN lead(margen_usd) OVER well < 0 THEN 1 ELSE 0 END AS label_riesgo,
       lead(oil_bbl) OVER well AS oil_bbl_next
FROM gold_monthly_kpis
WINDOW well AS (PARTITION BY pozo_id ORDER BY mes NULLS FIRST)
