-- uses: silver_production
WITH board AS (
    SELECT pozo_id, max(fecha) AS last_fecha, first(aceite_bbl ORDER BY fecha DESC) AS last_oil_bbl,
           max(fecha) FILTER (aceite_bbl > 0) AS last_producing_fecha,
           (max(max(fecha)) OVER () - max(fecha))::INTEGER AS days_silent
    FROM silver_production
    WHERE fecha IS NOT NULL
    GROUP BY pozo_id
)
SELECT *, CASE WHEN days_silent > 7 THEN 'silent' WHEN last_oil_bbl > 0 THEN 'producing'
               ELSE 'idle' END AS well_status
FROM board
