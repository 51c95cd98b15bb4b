-- uses: gold_features_ml
SELECT run_id, risk_score, label_riesgo
FROM issued_forecasts f
JOIN gold_features_ml g ON g.pozo_id = f.pozo_id AND g.mes = make_timestamp(epoch_us(f.mes))
WHERE isfinite(risk_score) AND margen_next IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, f.pozo_id, f.mes ORDER BY issued_at DESC) = 1
