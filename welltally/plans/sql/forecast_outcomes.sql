-- uses: monthly_oil
WITH forecasts AS (
    SELECT run_id, pozo_id, make_timestamp(epoch_us(f.mes)) AS mes, forecast_bbl
    FROM issued_forecasts f
    WHERE isfinite(forecast_bbl)
    QUALIFY row_number() OVER (PARTITION BY run_id, pozo_id, f.mes ORDER BY issued_at DESC) = 1
), outcomes AS (
    SELECT *, lead(oil_bbl) OVER (PARTITION BY pozo_id ORDER BY mes NULLS FIRST) AS outcome
    FROM monthly_oil
)
SELECT run_id, forecast_bbl, oil_bbl, outcome
FROM forecasts
JOIN outcomes USING (pozo_id, mes)
WHERE outcome IS NOT NULL
