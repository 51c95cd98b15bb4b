-- uses: silver_production, silver_costs, silver_prices
WITH lines AS (
    SELECT 'production' AS feed, source_file, landed_at, fecha, pozo_id IS NULL AS dropped
    FROM typed_production
    UNION ALL SELECT 'costs', source_file, landed_at, fecha, false FROM typed_costs
    UNION ALL SELECT 'prices', source_file, landed_at, fecha, false FROM typed_prices
), kept AS (
    SELECT 'production' AS feed, source_file, count(*) AS n FROM silver_production GROUP BY ALL
    UNION ALL SELECT 'costs', source_file, count(*) FROM silver_costs GROUP BY ALL
    UNION ALL SELECT 'prices', source_file, count(*) FROM silver_prices GROUP BY ALL
)
SELECT feed, source_file, min(landed_at) AS landed_at, count(*) AS rows_in,
       count(*) FILTER (dropped) AS rows_dropped,
       count(*) FILTER (NOT dropped) - coalesce(max(n), 0) AS rows_superseded,
       coalesce(max(n), 0) AS rows_kept, min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM lines
LEFT JOIN kept USING (feed, source_file)
GROUP BY feed, source_file
