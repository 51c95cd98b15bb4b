SELECT DISTINCT pozo_id, make_timestamp(epoch_us(f.mes)) AS mes,
       forecast_bbl AS y_hat_oil_bbl_next, run_id,
       make_timestamp(epoch_us(f.issued_at)) AS issued_at
FROM issued_forecasts f
WHERE isfinite(forecast_bbl)
QUALIFY rank() OVER (PARTITION BY f.mes ORDER BY f.issued_at DESC, run_id DESC) = 1
