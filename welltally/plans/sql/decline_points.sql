-- uses: silver_production
SELECT pozo_id, fecha, fecha - min(fecha) OVER (PARTITION BY pozo_id) AS t, ln(aceite_bbl) AS y
FROM silver_production
WHERE aceite_bbl > 0 AND landed_at::DATE - fecha BETWEEN 0 AND 365
QUALIFY count(*) OVER (PARTITION BY pozo_id) >= 30
