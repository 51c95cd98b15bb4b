-- uses: gold_features_ml
SELECT pozo_id, mes, oil_bbl_lag1, oil_bbl_lag2, oil_bbl_lag3, oil_bbl_ma3, oil_bbl_ma6,
       oil_bbl_std3, lifting_ma3, gor_ma3, oil_bbl_next, label_riesgo
FROM gold_features_ml
WHERE COLUMNS(*) IS NOT NULL
