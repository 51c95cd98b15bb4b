-- uses: silver_production
WITH producing AS (
    SELECT *, date_trunc('month', fecha) AS mes FROM silver_production WHERE aceite_bbl > 0
), months AS (
    SELECT pozo_id, mes, median(aceite_bbl) AS usual_bbl
    FROM producing
    GROUP BY ALL
)
SELECT pozo_id, fecha, aceite_bbl, usual_bbl, aceite_bbl - usual_bbl AS excess_bbl
FROM producing
JOIN months USING (pozo_id, mes)
WHERE aceite_bbl >= 5 * usual_bbl
