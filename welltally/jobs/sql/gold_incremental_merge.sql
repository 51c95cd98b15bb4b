-- uses: gold_monthly_kpis
WITH arrivals AS (
    SELECT pozo_id, date_trunc('month', fecha)::TIMESTAMP AS mes, min(landed_at) AS arrived
    FROM typed_production
    GROUP BY ALL
)
SELECT k.*, CASE WHEN arrived < '2025-10-01' THEN 0 WHEN arrived < '2025-11-01' THEN 1
                 WHEN arrived < '2025-12-01' THEN 2 ELSE 3 END AS first_load
FROM gold_monthly_kpis k
JOIN arrivals a ON a.pozo_id = k.pozo_id AND a.mes IS NOT DISTINCT FROM k.mes
