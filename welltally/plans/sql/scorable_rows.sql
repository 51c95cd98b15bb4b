-- uses: gold_features_ml
SELECT pozo_id, mes, oil_bbl_lag1, oil_bbl_lag2, oil_bbl_lag3, oil_bbl_ma3, oil_bbl_ma6,
       oil_bbl_std3, lifting_ma3, gor_ma3
FROM gold_features_ml
WHERE mes = (SELECT max(mes) FROM gold_features_ml)
  AND COLUMNS('_(lag|ma|std)[0-9]$') IS NOT NULL
