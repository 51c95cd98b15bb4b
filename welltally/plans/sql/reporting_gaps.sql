-- uses: silver_production
SELECT pozo_id, fecha + 1 AS gap_start, resumed - 1 AS gap_end,
       (resumed - fecha - 1)::INTEGER AS missing_days
FROM (SELECT *, lead(fecha) OVER (PARTITION BY pozo_id ORDER BY fecha) AS resumed
      FROM silver_production)
WHERE resumed - fecha > 1
